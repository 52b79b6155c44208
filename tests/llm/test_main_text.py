"""Main text of web pages: held-out layouts, whole tables, and odd markup."""

from __future__ import annotations

import html
import re
from itertools import product
from random import Random

import pytest

from lakelayer.llm import main_text
from lakelayer.llm.chain_model import ChainModel
from lakelayer.llm.page_layouts import labelled_pages


def test_held_out_layouts():
    model, right, blocks, exact = main_text.default_model(), 0, 0, 0
    pages = labelled_pages(200, seed=1)
    for page in pages:
        found = main_text.page_blocks(page)
        expected = [b.text for b in found if b.element.main]
        got = main_text.main_text(page, model).split("\n")
        exact += got == expected
        blocks += len(found)
        right += len(found) - len(set(got) ^ set(expected))
    assert right / blocks > 0.97 and exact / len(pages) > 0.88


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_articles_of_the_pages_table(spark, data_dir, scale):
    """These pages mark their article, which a pattern can cut out."""
    pages = spark.read.parquet(f"{data_dir}/{scale}/pages.parquet")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text.page_texts(spark, f"{data_dir}/{scale}").collect()}
    for page in pages.collect():
        article = re.search(r"(?s)<article>(.*?)</article>", page["html"] or "")
        blocks = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>|<br>", " ", article[1])) if article else []
        text = "\n".join(t for t in (" ".join(html.unescape(b).split()) for b in blocks) if t)
        assert got[page["page_id"]] == (text, len(text))


# The pages below are made up for the test.
@pytest.mark.parametrize("page, text", [
    ('<div id="cookieBanner">We use cookies. <button>OK</button></div><div class="top-nav"><a href=x>Home</a></div>'
     '<div class="post-content"><h1>A title</h1><p>First &amp; only&nbsp;<i>paragraph</i>\n here.<br>Next line.</p>'
     '<div class="ad-slot">Buy now!</div><p>Yes.</p></div><div class="comments-area"><p>Nice article, thanks.</p></div>',
     "A title\nFirst & only paragraph here. Next line.\nYes."),
    ("<h1>Plain</h1><p>Some text that says something.<p>And more of it.", "Plain\nSome text that says something.\nAnd more of it."),
    ("", ""), ("<script>var x = '<p>no</p>'</script><style>p{}</style>", ""),
])
def test_small_pages(page, text):
    assert main_text.main_text(page, main_text.default_model()) == text


def test_null_long_and_empty(spark):
    long = "<article>" + "<p>Word after word, one more.</p>" * 20_000 + "</article>"
    pages = spark.createDataFrame([(1, "u", None), (2, None, long), (2, None, long)], "page_id long, url string, html string")
    got = sorted(main_text.extract_main_text(pages).collect())
    assert got[0] == (1, "u", "", 0) and got[1] == got[2]
    assert got[1]["text"] == "\n".join(["Word after word, one more."] * 20_000)
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_decoding_finds_the_best_path():
    random = Random(1)
    examples = [([{random.choice("abc")} for _ in range(6)], [random.randint(0, 2) for _ in range(6)]) for _ in range(20)]
    model = ChainModel.train(examples, labels=3, steps=30)
    for items, _ in examples:
        scores = [model.scores(item) for item in items]
        value = lambda path: sum(s[k] for s, k in zip(scores, path)) + sum(model.moves[a, b] for a, b in zip(path, path[1:]))
        best = max(value(path) for path in product(range(3), repeat=6))
        assert abs(value(model.decode(scores)) - best) < 1e-9

"""Extract the main text of web pages: the article without the page around it.

A page becomes a sequence of leaf blocks, runs of text that no block element
divides. A conditional random field labels them from the elements they stand in and
from their text, and Viterbi's algorithm picks the likeliest labels of the whole page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakelayer.llm.chain_model import ChainModel
from lakelayer.llm.hashing import text_slices
from lakelayer.llm.page_layouts import labelled_pages

#: Labelled pages that the model learns from, unless others are given.
TRAINING_PAGES = 500

#: Elements within a run of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q ruby rb rp rt "
             "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN = set("head title script style template noscript textarea select svg math iframe object canvas audio video".split())
#: Open elements that the start of another one ends, up to the element that holds them.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
HOLDS_PARAGRAPHS = {"td", "th", "caption", "button"}
#: Elements that say nothing about what is in them.
PLAIN = INLINE | set("html body div p ul ol li dl dt dd table tbody thead tfoot tr td th h1 h2 h3 h4 h5 h6 hr center".split())


@dataclass(slots=True)
class Element:
    tag: str
    #: Names of all elements around the text, and those of the innermost one that has any.
    around: frozenset[str]
    nearest: tuple[str, ...]
    hidden: bool
    main: bool


@dataclass(slots=True)
class Block:
    text: str
    element: Element
    linked: int


def _names(tag: str, attributes: list[tuple[str, str | None]]) -> list[str]:
    """What an element is called: its tag, and the words of its class, id and role in the singular."""
    names = [] if tag in PLAIN else [tag]
    for key, value in attributes:
        if key in ("class", "id", "role") and value:
            spaced = re.sub(r"([a-z])([A-Z])", r"\1 \2", value)
            names += [w.lower().rstrip("s") for w in re.findall(r"[A-Za-z]{2,}", spaced)]
    return names


class BlockParser(HTMLParser):
    """Splits a page into leaf blocks. Tags may be left open, and stray end tags are skipped."""

    def __init__(self, known: dict[str, int] | None = None):
        super().__init__(convert_charrefs=True)
        self.known, self.blocks, self.links = known, [], 0
        self.open = [Element("", frozenset(), (), False, False)]
        self.held: list[str] = []
        self.linked = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.held).split())
        if text:
            self.blocks.append(Block(text, self.open[-1], self.linked))
        self.held, self.linked = [], 0

    def _close(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` stands inside it."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.held.append(" ")
        if tag in INLINE:
            self.links += tag == "a"
        else:
            self._end_block()
            self._close({"p"}, HOLDS_PARAGRAPHS)
            if tag in ENDED_BY:
                self._close(*ENDED_BY[tag])
        if tag in VOID or tag == "a":
            return
        outer, names = self.open[-1], _names(tag, attributes)
        if self.known is not None:
            names = [n for n in names if "in " + n in self.known]
        label = dict(attributes).get("data-main") if self.known is None else None
        self.open.append(Element(tag, outer.around.union(names) if names else outer.around, tuple(names) or outer.nearest,
                                 outer.hidden or tag in HIDDEN, outer.main if label is None else label == "yes"))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(self.links - 1, 0)
        elif tag in INLINE:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag not in INLINE:
                    return
                if self.open[i].tag == tag:
                    del self.open[i]
                    return
        else:
            self._end_block()
            self.links = 0
            self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.held.append(data)
            self.linked += len(data) if self.links else 0


def page_blocks(html: str, known: dict[str, int] | None = None) -> list[Block]:
    """The leaf blocks of a page, with white space made single; ``known`` features limit the names kept."""
    parser = BlockParser(known)
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.blocks


def _place_features(element: Element) -> list[str]:
    return [f"tag {element.tag}", *("in " + n for n in element.around), *("nearest " + n for n in element.nearest),
            *([] if element.nearest else ["nearest none"])]


def _text_features(block: Block) -> list[str]:
    text, size = block.text, len(block.text)
    return ["always", f"size {size.bit_length()}", f"linked {4 * block.linked // max(size, 1)}", f"ends {text[-1] in '.!?:;…'}",
            f"commas {min(text.count(','), 3)}", f"mark {text[0] in '©®™|»«•'}"]


def train_model(pages: list[str]) -> ChainModel:
    """Learn from pages whose ``data-main`` attributes tell the main text."""
    examples = []
    for html in pages:
        blocks = page_blocks(html)
        if blocks:
            examples.append(([_place_features(b.element) + _text_features(b) for b in blocks], [int(b.element.main) for b in blocks]))
    return ChainModel.train(examples)


@lru_cache(maxsize=1)
def default_model() -> ChainModel:
    return train_model(labelled_pages(TRAINING_PAGES))


def main_text(html: str | None, model: ChainModel, cache: dict | None = None) -> str:
    """The main text of one page, a line per block; empty for null or when there is none."""
    cache = {} if cache is None else cache

    def scores(kind, key, features) -> list[float]:
        if (kind, key) not in cache:
            if len(cache) > 100_000:
                cache.clear()
            cache[kind, key] = model.scores(features)
        return cache[kind, key]

    blocks, told = page_blocks(html or "", model.features), []
    for block in blocks:
        element, features = block.element, _text_features(block)
        place = scores(0, (element.tag, element.around, element.nearest), _place_features(element))
        told.append([a + b for a, b in zip(place, scores(1, tuple(features), features))])
    return "\n".join(b.text for b, label in zip(blocks, model.decode(told)) if label)


def extract_main_text(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages (page_id, url, html)``.

    White space inside a block, non-breaking spaces and line breaks included, becomes one space. Pages without
    main text, empty and null ones give an empty text. Repeated rows give repeated rows.
    """
    model = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict = {}
        for whole in batches:
            for batch in text_slices(whole, "html"):
                texts = [main_text(html, model, cache) for html in batch.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{root.rstrip('/')}/pages.parquet"))

"""Small cases for the training-data operators. All texts, identifiers and vectors are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest

from lakelayer.llm import archives, language_model, lines, mixing, near_duplicates, personal_data, quality
from lakelayer.llm import sentence_pieces, token_counts, vectors
from lakelayer.llm.corpus import Workspace

DOCS = "doc_id bigint, text string, source string, node string, label string"


def docs(spark, *rows):
    """Documents with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, s, "n", "l") for i, t, s in rows], DOCS)


def words(start, n):
    return " ".join(f"w{i}" for i in range(start, start + n))


@pytest.fixture()
def work(spark):
    return Workspace(spark, "tests")


def test_near_duplicates_links_groups_and_odd_rows(spark, work):
    near = words(0, 100)
    rows = docs(spark, (5, near, "a"), (3, near + " more", "a"), (9, near.upper(), "a"), (7, words(500, 80), "a"),
                (1, "", "a"), (2, None, "a"), (4, "two words", None), (6, "Two  words", None), (None, near, "b"), (7, words(500, 80), "a"))
    got = near_duplicates.near_duplicates(rows, work).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in got) == [
        (0, 96, 3, False), (1, 0, 1, True), (2, 0, 2, True), (3, 97, 3, True), (4, 1, 4, True), (5, 96, 3, False),
        (6, 1, 4, False), (7, 76, 7, True), (7, 76, 7, True), (9, 96, 3, False)]
    kept = near_duplicates.drop_near_duplicates(spark, rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 7]


def test_dropping_near_duplicates_starts_at_80_percent(spark):
    # 86 of 106 shingles are shared by the first two, 84 of 108 by the first and the third.
    rows = docs(spark, (1, words(0, 100), "a"), (2, words(0, 90) + " " + words(500, 10), "a"), (3, words(12, 88) + " " + words(700, 12), "a"))
    assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(spark, rows).collect()) == [1, 3]


def test_near_duplicates_of_nothing(spark, work):
    assert near_duplicates.near_duplicates(docs(spark), work).count() == 0


def test_lines_go_when_an_earlier_one_is_similar(spark, work):
    line = words(0, 10)
    rows = docs(spark, (2, f"{line} extra\nother line here\n\n{line}", "a"), (1, f"{line}\nunique thing", "a"), (3, None, "a"), (4, "", "a"))
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in lines.without_repeated_lines(rows, work).collect()}
    assert got == {1: (f"{line}\nunique thing", 2, 0), 2: ("other line here\n", 4, 2), 3: (None, 0, 0), 4: ("", 1, 0)}


def test_only_wanted_lines_are_moved(spark):
    rows = spark.range(20_000).selectExpr("xxhash64(id) as h", "id")
    got = [r.id for r in lines._probably_in(rows, rows.where("id % 100 = 0"), "h").collect()]
    assert set(range(0, 20_000, 100)) <= set(got) and len(got) == len(set(got)) < 2_000


def test_long_unlike_lines_are_told_apart_without_their_texts(spark):
    pairs = []

    class Watched(Workspace):
        def save(self, df, name):
            saved = super().save(df, name)
            if name == "pairs":
                pairs.append(saved.count())
            return saved

    random = np.random.default_rng(3)
    rows = docs(spark, *((i, " ".join(f"v{x}" for x in random.permutation(400)[:160]), "a") for i in range(60)))
    assert {r.n_removed for r in lines.without_repeated_lines(rows, Watched(spark, "tests")).collect()} == {0}
    assert sum(pairs) < 100


def test_all_words_of_lines_are_compared_in_turns(spark):
    saved = []

    class Watched(Workspace):
        def save(self, df, name):
            saved.append(name)
            return super().save(df, name)

    rows = docs(spark, (1, words(0, 10), "a"), (2, words(0, 10) + " more", "a"), (3, words(50, 10), "a"))
    assert {r.doc_id: r.n_removed for r in lines.without_repeated_lines(rows, Watched(spark, "tests")).collect()} == {1: 0, 2: 1, 3: 0}
    # Once against the first line with a shared word, once against all lines.
    assert saved.count("pairs") == 2 * lines.TURNS


def test_line_dedup_equals_comparing_all_lines(spark, work):
    random = np.random.default_rng(5)
    made = [[f"v{int(x)}" for x in random.zipf(1.3, size=size) % 400] for size in random.integers(1, 90, size=60)]
    texts = []
    for i in range(300):
        line = list(made[int(random.integers(60))])
        for _ in range(int(random.integers(0, 1 + len(line) // 8))):
            line[int(random.integers(len(line)))] = f"new{int(random.integers(50))}"
        texts.append(" ".join(line))
    rows = docs(spark, *((i, "\n".join(texts[3 * i:3 * i + 3]), "a") for i in range(100)))
    sets = [set(t.split()) for t in texts]
    stay = [not any(100 * len(a & b) >= 80 * len(a | b) for b in sets[:i]) for i, a in enumerate(sets)]
    got = {r.doc_id: r.text for r in lines.without_repeated_lines(rows, work).collect()}
    assert got == {i: "\n".join(t for t, s in zip(texts[3 * i:3 * i + 3], stay[3 * i:3 * i + 3]) if s) for i in range(100)}
    assert 60 < sum(stay) < 290


def test_quality_statistics_and_verdicts(spark):
    good, junk = words(0, 60), " ".join(f"w{i}%%%" for i in range(60))
    rows = docs(spark, *((i, good + f" x{i}", "a") for i in range(20)), (50, junk, "a"), (51, "a b c " * 30, "a"), (52, None, "a"),
                (53, "same\nsame\n \n#", "a"))
    trusted = spark.createDataFrame([(i,) for i in range(20)], "doc_id bigint")
    got = {r.doc_id: r for r in quality.quality_verdicts(rows, trusted).collect()}
    assert all(got[i].kept for i in range(20)) and not got[50].kept and not got[50].base_failed
    assert (got[51].n_words, got[51].n_repeat_words, got[51].base_failed) == (90, 90, True)
    assert (got[52].n_words, got[52].kept) == (0, False)
    assert (got[53].n_words, got[53].word_chars, got[53].n_symbols, got[53].n_dup_lines) == (3, 9, 1, 1)


def test_knapsack_hits_the_budget():
    lengths, counts = np.array([3, 7, 50_000]), np.array([10, 10, 4])
    for budget in (0, 6, 41, 50_013, 150_100, 10**9):
        take = mixing.fit_budget(lengths, counts, budget)
        assert (take <= counts).all() and (take >= 0).all()
        total = int((take * lengths).sum())
        assert total == min(budget, int((lengths * counts).sum()))


def test_mix_meets_targets(spark, work):
    rows = docs(spark, *((i, words(i, 1 + i % 9), "abc"[i % 3]) for i in range(300)), (900, None, "a"), (901, "", None), (902, "x y", None))
    got = mixing.mix_sources(rows, work).collect()
    assert len(got) == 303 and all(r.copies <= 2 for r in got)
    taken, targets = {}, {}
    for r in got:
        targets[r.source_size] = r.target
        taken[r.source_size] = taken.get(r.source_size, 0) + r.copies * r["size"]
    assert all(0 <= targets[s] - taken[s] < 2 for s in targets)
    assert sum(r["size"] for r in got) * 1.5 == pytest.approx(sum(targets.values()))


def test_token_counts_agree_with_the_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ["", None, "It's  two\n\n lines, isn't it?", "naïve 你好 😀" * 5, "a<|endoftext|>b  <|end", "x" * 3000]
    with open(path, encoding="utf-8") as file:
        got = token_counts.count_tokens(docs(spark, *((i, t, "a") for i, t in enumerate(texts))), file.read(), limit=6).collect()
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.n_tokens == count(text) and r.over_limit == (r.n_tokens > 6) and r.n_bytes == len(text.encode())
        assert r.limit_chars == max(i for i in range(min(len(text), 900) + 1) if count(text[:i]) <= 6)


def test_sentence_pieces_agree_with_the_library_and_decode(spark):
    import sentencepiece
    model = sentence_pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["", None, " two  spaces\tand\nlines ", "naïve 你好 😀", "word " * 2000]
    encoded = sentence_pieces.encode_documents(docs(spark, *((i, t, "a") for i, t in enumerate(texts))), model)
    assert all(r.token_ids == library.encode(texts[r.doc_id] or "") and r.restored for r in encoded.collect())
    assert {r.doc_id: r.text for r in sentence_pieces.decode_documents(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_language_model_learns_its_corpus(spark, work):
    rows = docs(spark, *((i, "the cat sat on the mat and the dog ran " * 200, "a") for i in range(200)), (None, None, "a"), (999, "", "a"))
    got = language_model.score_texts(rows.coalesce(1), work).collect()
    held = [r for r in got if r.held_out and r.n_tokens > 1]
    assert held and all(r.score > r.base_score and r.n_known == r.n_tokens == 2001 for r in held)
    assert [r.n_tokens for r in got if r.doc_id is None] == [1]


def test_language_model_learns_every_word_pair(spark, work):
    # Each of 40,000 word pairs is always followed by the same word.
    pairs = np.random.default_rng(3).integers(200, size=(400, 600, 2))
    rows = docs(spark, *((i, " ".join(f"a{a} b{b} c{(a * 7919 + b * 104729) % 1009 % 200}" for a, b in text), "a") for i, text in enumerate(pairs.tolist())))
    held = [r for r in language_model.score_texts(rows, work).collect() if r.held_out]
    assert sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held) > 0.3


def test_words_after_a_frequent_word_are_dealt_out_by_longer_contexts():
    before = np.random.default_rng(4).integers(1000, size=(20_000, 3)).astype(np.uint32)
    before[:, 0] = 7
    alone = language_model._shards(before, np.zeros(0, np.uint64), np.zeros(0, np.uint64), 16)
    assert len(set(alone)) == 1
    frequent = language_model._contexts(before[:1])[0]
    spread = language_model._shards(before, frequent, np.array([64], np.uint64), 16)
    assert np.bincount(spread, minlength=16).max() < 10_000
    # Equal pairs stay together.
    assert len(set(zip(before[:, 1].tolist(), spread.tolist()))) == len(set(before[:, 1].tolist()))


def test_what_is_learned_of_many_texts_returns_in_few_rows(spark):
    # The words of 300 texts are dealt over 50 shards; the last ten texts are there twice.
    texts = [(i, i % 10 == 0, words(i, 60)) for i in range(300)]
    rows = spark.createDataFrame([*texts, *texts[-10:]], "row_key bigint, held_out boolean, text string").coalesce(1)
    none = np.zeros(0, np.uint64)
    learned = language_model._learned(rows, (none, none), np.ones(language_model.CLASSES), 50)
    assert learned.count() <= 50
    sums = language_model._by_text(learned.union(learned)).collect()
    assert sorted(r.row_key for r in sums) == list(range(300)) and all(61 * -6 < r.learned < 0 for r in sums)
    assert [r.learned for r in language_model._by_text(learned).sort("row_key").collect()] == pytest.approx([r.learned for r in sorted(sums)])


def test_personal_data_by_rule_and_by_surroundings(spark, work):
    known = [(i, f"please write to my address user{i}@example.com if you can", "a") for i in range(60)]
    rows = docs(spark, *known, (100, "please write to my address user7.example@localhost if you can", "a"),
                (101, "call +1 (555) 010-9999 or 192.0.2.7 or 300.1.1.1, card 4111 1111 1111 1111", "a"), (102, None, "a"))
    got = {r.doc_id: r for r in personal_data.find_personal_data(rows, work).collect()}
    assert got[100].n_email == 0 and got[100].spans == "email:27:50"
    assert got[101].spans == "ip:26:35,card:55:74,phone:5:22"
    assert got[102].spans == "" and got[5].spans == "email:27:44"


def test_vectors_link_by_cosine(spark, work):
    random = np.random.default_rng(1)
    base = random.normal(size=(40, 16))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.concatenate((base, base * 3 + random.normal(size=base.shape) * 0.01)))]
    rows += [(80, rows[0][1]), (81, None), (82, [0.0] * 16), (83, [float("nan")] * 16), (84, [1.0, None])]
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), work).collect()}
    assert all(got[i].component_id == i % 40 and got[i].n_links == (2 if i % 40 == 0 else 1) for i in range(80))
    assert [(got[i].n_links, got[i].component_id) for i in range(80, 85)] == [(2, 0), (0, 81), (0, 82), (0, 83), (0, 84)]


def test_vectors_of_a_large_bucket_are_dealt_out_evenly(spark):
    nodes = spark.range(8000).selectExpr("cast(id as string) as node", "array(7L) as codes")
    dealt = vectors._block_pairs(nodes)
    assert dealt.count() == 8000 * 16
    assert dealt.groupBy("cell").count().agg({"count": "max"}).first()[0] < 10 * vectors.BLOCK


def test_archives_convert_both_versions(spark, tmp_dir):
    for version, fields in ((1, ""), (2, "200 - - 0 x.arc ")):
        about = f"{version} 0 test\nURL ... Archive-length\n".encode()
        out = f"filedesc://x 0.0.0.0 20240101000000 text/plain {fields}{len(about)}\n".encode() + about + b"\n"
        for n in (version, version + 10):
            body = f"HTTP/1.1 200 OK\r\nX-Id: {n}\r\nContent-Length: 9\r\n\r\na\r\n\r\nWARC".encode()
            out += f"http://example.com/{n} 192.0.2.1 20240102030405 text/html {fields}{len(body)}\n".encode() + body + b"\n"
        os.makedirs(f"{tmp_dir}/arc", exist_ok=True)
        with open(f"{tmp_dir}/arc/{version}.arc", "wb") as file:
            file.write(out)
    got = sorted(tuple(r) for r in archives.converted_pages(spark, f"{tmp_dir}/arc", "X-Id").collect())
    assert [(r[0], r[1], r[3], r[4]) for r in got] == [(1, 9, "response", None), (2, 9, "revisit", 1), (11, 9, "revisit", 1), (12, 9, "revisit", 1)]
    assert {r[2] for r in got} == {archives.sha1_base32(b"a\r\n\r\nWARC")} and got[0][6] == "2024-01-02T03:04:05Z"

"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words. Words are ordered by rarity in the corpus, so that
two similar sets must share a word among the first few of both (the prefix
filter). Pairs found that way are thinned by the sets' sizes, by how many more
words the positions of the shared one leave room for, and by 64-bit signatures that
differ in no more bits than the sets do in words. What remains is confirmed on the
lines' full word sets. Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayer.llm.corpus import SPACE, WORD, Workspace, ascii_lower, documents

SIMILARITY_PERCENT = 80
#: Words are counted in this many buckets; only the order of tokens depends on it.
RARITY_BUCKETS = 1 << 17
#: Turns in which the words of all lines are compared, so that the executors' disks hold a part of them at a time.
TURNS = 4


def _words(line: Column) -> Column:
    return F.transform(F.array_remove(F.split(ascii_lower(line), SPACE), ""), lambda w: F.xxhash64(w))


def _rarity(lines: DataFrame, buckets: int) -> Column:
    """An array literal with each word bucket's place in order of frequency."""
    # Words are hashed after the explode, where generated code does it.
    words = lines.select(F.explode(F.split(ascii_lower(F.col("line")), SPACE)).alias("word")).where("word <> ''")
    counts = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(buckets)).alias("bucket")).count().collect()
    place = [0] * buckets
    for i, row in enumerate(sorted(counts, key=lambda r: (r["count"], r["bucket"]))):
        place[row["bucket"]] = i
    return F.split(F.lit(",".join(map(str, place))), ",").cast("array<bigint>")


def _may_match(percent: int) -> str:
    """Whether sets of sizes n and m whose first shared word is at places r and s can be this similar."""
    return (f"100 * least(n, m) >= {percent} * greatest(n, m)"
            f" and {100 + percent} * least(n - r, m - s) >= {percent} * (n + m)"
            f" and {100 + percent} * bit_count(signature ^ other) <= {100 - percent} * (n + m)"
            f" and (half = 0 or half2 = 0 or {100 + percent} * (bit_count(half ^ half2)"
            f" + bit_count(signature ^ other ^ half ^ half2)) <= {100 - percent} * (n + m))")


def _probably_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` whose hash ``key`` is in ``wanted``, and few others, without moving the rest of them.

    All executors get a bit map of the wanted hashes, of at most 8 MB.
    """
    words = min(1 << 20, max(1 << 10, 1 << (wanted.count() // 8).bit_length()))
    slot = F.shiftright(key, 6).bitwiseAND(F.lit(words - 1))
    bit = F.expr(f"shiftleft(1L, cast({key} & 63 as int))")
    bits = wanted.groupBy(slot.alias("_slot")).agg(F.bit_or(bit).alias("_bits"))
    held = rows.withColumn("_slot", slot).join(F.broadcast(bits), "_slot")
    return held.where(F.col("_bits").bitwiseAND(bit) != 0).select(*rows.columns)


def repeated_lines(docs: DataFrame, work: Workspace, percent: int = SIMILARITY_PERCENT,
                   buckets: int = RARITY_BUCKETS) -> DataFrame:
    """``doc_id, text_hash, kept`` for each document with lines to keep: their numbers from 0.

    A line goes when an earlier line has a Jaccard similarity of ``percent`` % or
    more; earlier means a smaller doc_id, then line number, null ids first.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    # A test of the tokens instead would be pushed down and compute them twice.
    lines = lines.where(F.col("line").rlike(WORD))
    place = _rarity(lines, buckets)
    # A word's rarity leads its token, as much of its hash as a positive number has room for follows.
    room = 63 - (buckets - 1).bit_length()
    token = lambda w: F.shiftleft(F.get(place, F.pmod(w, F.lit(buckets)).cast("int")), room).bitwiseOR(w.bitwiseAND(F.lit((1 << room) - 1)))
    lines = lines.withColumn("tokens", F.sort_array(F.array_distinct(F.transform(_words(F.col("line")), token))))
    n = F.size("tokens")
    signature = F.expr("aggregate(tokens, 0L, (bits, t) -> bits ^ shiftleft(1L, cast(t & 63 as int)))")
    # Large sets fill 64 bits, so half of their words also sign apart: that makes 128.
    half = F.expr("if(size(tokens) < 64, 0L, aggregate(filter(tokens, t -> (t & 64) = 0), 0L, (bits, t) -> bits ^ shiftleft(1L, cast(t & 63 as int))))")
    lines = lines.select("doc_id", "text_hash", "line_no", F.xxhash64("line").alias("line_hash"), F.xxhash64("tokens").alias("id"),
                         n.alias("n"), signature.alias("signature"), half.alias("half"), F.slice("tokens", F.lit(1), n - F.ceil(n * percent / F.lit(100.0)).cast("int") + 1).alias("prefix"))
    # Postings carry the leading half of a token; words that share it are told apart when pairs are confirmed.
    lines = lines.withColumn("prefix", F.transform("prefix", lambda t: F.shiftright(t, 32).cast("int")))
    # Equal sets are one node, which stands where it occurs first. Nodes are numbered in
    # that order, so that a posting says where its set stands by one short number.
    sets = lines.groupBy("id", "n", "signature", "half").agg(
        F.min(F.struct("doc_id", "line_no", "text_hash", "line_hash")).alias("at"), F.first("prefix").alias("prefix"))
    sets = work.save(sets.sort("at", "id").select(F.monotonically_increasing_id().alias("set"), "at", "n", "signature", "half", "prefix"), "sets")

    def candidates(meet: Callable[[Callable[[DataFrame], DataFrame]], DataFrame]) -> DataFrame:
        """The pairs that may match of those that ``meet(postings)`` makes, turn by turn."""
        found = []
        for turn in range(TURNS):
            def postings(of: DataFrame) -> DataFrame:
                words = of.select("set", "n", "signature", "half", F.posexplode("prefix").alias("r", "token"))
                return words.where(F.pmod("token", F.lit(TURNS)) == turn)

            pairs = meet(postings).where(f"before < set and {_may_match(percent)}")
            found.append(work.save(pairs.select("set", "before").distinct(), "pairs"))
        return reduce(DataFrame.union, found).distinct()

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The sets of ``pairs (set, before)`` that do nearly repeat the one before."""
        ids = pairs.select("set").union(pairs.select("before")).distinct()
        wanted = work.save(sets.join(ids, "set").select("set", F.col("at.line_hash").alias("line_hash")), "wanted")
        found = docs.select(F.explode(F.split("text", "\n")).alias("line")).withColumn("line_hash", F.xxhash64("line"))
        found = _probably_in(found, wanted, "line_hash").join(wanted, "line_hash")
        texts = work.save(found.groupBy("set").agg(F.first("line").alias("line")), "texts")
        texts = texts.select("set", F.array_distinct(F.array_remove(F.split(ascii_lower(F.col("line")), SPACE), "")).alias("words"))
        pairs = pairs.join(texts, "set").join(texts.select(F.col("set").alias("before"), F.col("words").alias("others")), "before")
        common = F.size(F.array_intersect("words", "others"))
        repeats = pairs.where(100 * common >= percent * (F.size("words") + F.size("others") - common))
        return work.save(repeats.select("set").distinct(), "repeats")

    # Most repeats show against the first line with a shared word. That settles large
    # groups of near copies in proportion to their size; only the rest meets all lines.
    first = F.first(F.struct(F.col("set").alias("before"), F.col("n").alias("m"), F.col("r").alias("s"), F.col("signature").alias("other"), F.col("half").alias("half2")))
    repeats = confirmed(candidates(lambda postings: postings(sets).withColumn("first", first.over(Window.partitionBy("token").orderBy("set")))
                                   .select("set", "n", "r", "signature", "half", "first.*")))
    rest = sets.join(repeats, "set", "left_anti")
    repeats = repeats.union(confirmed(candidates(
        lambda postings: postings(rest).join(postings(sets).toDF("before", "m", "other", "half2", "s", "token"), "token"))))
    return sets.join(repeats, "set", "left_anti").groupBy("at.doc_id", "at.text_hash").agg(F.collect_set("at.line_no").alias("kept"))


def without_repeated_lines(docs: DataFrame, work: Workspace, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with ``text`` less its repeated lines, and ``n_lines`` and ``n_removed``.

    Lines without words stay. A null text stays null and counts no lines. Rows that
    agree in id and text get the same result.
    """
    kept = repeated_lines(docs, work, percent).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("kept").alias("_kept"))
    rows = docs.withColumn("_text_hash", F.xxhash64("text")).join(
        kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left")
    rows = rows.withColumn("_lines", F.split("text", "\n"))
    blank = F.filter(F.transform("_lines", lambda line, i: F.when(~line.rlike(r"[^\x20\x09-\x0D]"), i)), lambda i: i.isNotNull())
    rows = rows.withColumn("_stay", F.sort_array(F.concat(blank, F.coalesce("_kept", F.array().cast("array<int>")))))
    text = F.array_join(F.transform("_stay", lambda i: F.get("_lines", i)), "\n")
    return rows.withColumns({
        "text": F.when(F.col("text").isNotNull(), text),
        "n_lines": F.coalesce(F.size("_lines"), F.lit(0)).cast("bigint"),
        "n_removed": F.coalesce(F.size("_lines") - F.size("_stay"), F.lit(0)).cast("bigint"),
    }).select(*docs.columns, "n_lines", "n_removed")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines that nearly repeat an earlier one."""
    docs = documents(spark, root).select("doc_id", "text")
    return without_repeated_lines(docs, Workspace(spark, "lines"))


def unrepeated_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines removed; ``n_chars``, where present, follows the text."""
    out = without_repeated_lines(docs, Workspace(spark, "lines"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)

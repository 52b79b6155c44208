"""Personal data in text: fixed patterns, then identifiers found by their surroundings.

Addresses, numbers and phones that the fixed rules find are seeds, and so are long
hexadecimal strings behind an assignment sign, as keys and tokens are written. The words
before and after them are lexical patterns; patterns and the identifier-like
strings they surround form a graph. Confidence moves over it in rounds: a pattern
is as good as the share of its instances that are confirmed, an instance as good
as its best pattern. Patterns that end with high confidence mark further
identifiers of the same kind. A secret counts only where such a pattern surrounds it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.llm.corpus import WORD, Workspace, documents
from lakelayer.llm.hashing import text_slices

KINDS = ("email", "ip", "card", "phone")
SECRET = len(KINDS)
ROUNDS = 3
#: A pattern needs this many confirmed instances, and this share of all its instances.
LEAST_INSTANCES = 5
LEAST_CONFIDENCE = 0.9

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(WORD)
#: What may be an identifier: an at sign, six digits, or a long run of letters and digits with a digit.
LIKELY = re.compile(r"@|(?:[0-9].*?){6}|(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{20}", re.DOTALL)
HEX_KEY = re.compile(r"(?<![A-Za-z0-9])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,}(?![A-Za-z0-9])")
EDGES = "\"'()[]{}<>,.;:!?#*$%&|"
#: An assignment sign right before a value, apart from spaces and quotes.
NAMED = re.compile(r"[A-Za-z0-9_.-]+[=:](?=[\"']?[A-Za-z0-9])")
ASSIGNED = re.compile(r"[=:][\s\"']*\Z")


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind number, start, end)`` of what the fixed rules find, by kind and place."""
    found, floor, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append((0, start, match.end()))
            floor = match.end()
        at = text.find("@", max(at + 1, floor))
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def candidates(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Identifier-like strings with the patterns around them; ``kind`` is null where no rule applies."""
    words = [m.span() for m in TOKEN.finditer(text)]
    shape = lambda part: [re.sub(r"[0-9]", "0", text[a:b].lower()) for a, b in part]
    taken: list[list[int]] = []
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if taken and start < taken[-1][2]:
            taken[-1][2] = max(end, taken[-1][2])
        else:
            taken.append([kind, start, end])
    out, i, at = [], 0, 0
    while i < len(words):
        start, end = words[i]
        first, opening = i, start
        while at < len(taken) and taken[at][2] <= start:
            at += 1
        if at < len(taken) and taken[at][1] < end:
            kind, start, end = taken[at]
            while i + 1 < len(words) and words[i + 1][0] < end:
                i += 1
        elif LIKELY.search(text, start, end):
            kind = None
            key = HEX_KEY.search(text, start, end)
            if key and ASSIGNED.search(text, words[i - 1][0] if i else start, key.start()):
                kind, (start, end) = SECRET, key.span()
            else:
                # A value may stand behind its name and sign in one word.
                named = NAMED.match(text, start, end)
                start = named.end() if named else start
                while start < end and text[start] in EDGES:
                    start += 1
                while end > start and text[end - 1] in EDGES:
                    end -= 1
        else:
            i += 1
            continue
        lead = [(opening, start)] if text[opening:start].strip(EDGES) else []
        before, after = shape([*words[max(0, first - 2):first], *lead][-2:]), shape(words[i + 1:i + 3])
        patterns = [" ".join(["before", *before])] * (len(before) == 2) + [" ".join(["after", *after])] * (len(after) == 2)
        out.append({"kind": kind, "start": start, "end": end, "patterns": patterns,
                    "instance": hashlib.blake2b(text[start:end].lower().encode(), digest_size=16).hexdigest()})
        i += 1
    return out


def _join(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def _scan(docs: DataFrame) -> DataFrame:
    """Fixed spans and candidates of every row."""
    found_type = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                                     ("patterns", pa.list_(pa.string())), ("instance", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                marked = pc.match_substring_regex(batch.column("text"), "[0-9@]").to_pylist()
                texts = [t.as_py() if m else "" for t, m in zip(batch.column("text"), marked)]
                spans = [fixed_spans(t) for t in texts]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), batch.column("row_key"),
                    *(pa.array([sum(s[0] == k for s in own) for own in spans], pa.int64()) for k in range(4)),
                    pa.array([hashlib.sha256(_join(s).encode()).hexdigest() for s in spans]), pa.array(map(_join, spans), pa.string()),
                    pa.array([candidates(t, s) if t else [] for t, s in zip(texts, spans)], found_type),
                ], names=["doc_id", "row_key", *(f"n_{k}" for k in KINDS), "base_sha256", "fixed", "found"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} bigint" for k in KINDS)
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key")).mapInArrow(
        run, f"doc_id {kind}, row_key bigint, {counts}, base_sha256 string, fixed string, "
             "found array<struct<kind:int,start:int,end:int,patterns:array<string>,instance:string>>")


def confident_patterns(found: DataFrame, work: Workspace, rounds: int = ROUNDS) -> DataFrame:
    """``pattern, kind`` of the patterns of ``found (pattern, instance, kind)`` that earn high confidence."""
    edges = work.save(found.groupBy("pattern", "instance").agg(F.min("kind").alias("seed")), "edges")
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("instances")).where(F.col("instances") >= LEAST_INSTANCES)
    edges = work.save(edges.join(sizes, "pattern"), "edges")
    known = edges.where("seed is not null").select("instance", F.col("seed").alias("kind"), F.lit(1.0).alias("trust")).distinct()
    seeds, patterns = known, None
    for _ in range(rounds):
        patterns = edges.join(known, "instance").groupBy("pattern", "kind", "instances").agg(
            F.sum("trust").alias("sum")).where(F.col("sum") >= LEAST_INSTANCES).withColumn("trust", F.col("sum") / F.col("instances"))
        patterns = work.save(patterns.where(F.col("trust") >= LEAST_CONFIDENCE).select("pattern", "kind", "trust"), "patterns")
        learned = edges.where("seed is null").join(patterns, "pattern").groupBy("instance", "kind").agg(F.max("trust").alias("trust"))
        known = work.save(seeds.union(learned.select("instance", "kind", "trust")), "known")
    return patterns.groupBy("pattern").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"))


def find_personal_data(docs: DataFrame, work: Workspace) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` per row of ``docs (doc_id, text)``.

    The counts and the digest cover what the fixed rules find; ``spans`` holds that
    and what patterns add, secrets included, as ``kind:start:end`` in code points. Null and empty texts
    have no spans. Repeated rows give repeated rows.
    """
    rows = work.save(_scan(docs), "found")
    found = rows.select("row_key", F.explode("found").alias("c")).select("row_key", "c.*").withColumn("pattern", F.explode("patterns"))
    patterns = confident_patterns(found.select("pattern", "instance", "kind"), work).withColumnRenamed("kind", "new")
    added = found.where(f"kind is null or kind = {SECRET}").join(patterns, "pattern").where("kind is null or kind = new").groupBy("row_key", "start", "end").agg(F.min("new").alias("new"))
    added = added.groupBy("row_key").agg(F.collect_list(F.struct("new", "start", "end")).alias("added"))
    names = F.array(*map(F.lit, [*KINDS, "secret"]))
    fixed = F.transform(F.filter(F.split("fixed", ","), lambda s: s != ""), lambda s: F.struct(
        (F.array_position(names, F.split_part(s, F.lit(":"), F.lit(1))) - 1).cast("int").alias("new"),
        F.split_part(s, F.lit(":"), F.lit(2)).cast("int").alias("start"), F.split_part(s, F.lit(":"), F.lit(3)).cast("int").alias("end")))
    both = F.transform(F.sort_array(F.concat(fixed, "added")), lambda s: F.concat_ws(":", F.get(names, s["new"]), s["start"], s["end"]))
    spans = F.when(F.col("added").isNull(), F.col("fixed")).otherwise(F.array_join(both, ","))
    return rows.join(added, "row_key", "left").select("doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", spans.alias("spans"))


def documents_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in all documents."""
    return find_personal_data(documents(spark, root), Workspace(spark, "personal-data"))

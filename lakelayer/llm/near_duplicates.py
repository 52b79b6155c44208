"""Near-duplicate documents by circulant MinHash, confirmed on their full shingle sets.

Circulant MinHash needs two permutations only. The first places each shingle on
a ring of 2**32 positions; the second ranks the positions. Coordinate ``k`` of a
signature is the smallest rank after the ring is turned by ``k``. Bands of
coordinates propose pairs, and each pair is confirmed by exact Jaccard similarity.

Large groups of copies are never expanded into pairs. Equal shingle sets become
one node. In each band's bucket, nodes are first compared with one leader, and
whatever that connects needs no further comparison. Only then are the pairs still
unconnected within a bucket compared, so no link that joins two components is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.llm.components import connected_components
from lakelayer.llm.corpus import Workspace, documents, repeat_documents
from lakelayer.llm.hashing import mix, shingles, text_slices, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
BANDS = 16
BAND_ROWS = 4
#: Nodes on either side of one block comparison.
REST_BLOCK = 256
MEMBER_BLOCK = 1024


def _ranks(places: np.ndarray) -> np.ndarray:
    """The second permutation: a bijective mix of 32-bit ring positions."""
    x = places ^ (places >> np.uint32(16))
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: np.ndarray, offsets: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash signatures (texts x coordinates) of non-empty shingle sets."""
    places = (sets >> np.uint64(32)).astype(np.uint32)
    out = np.empty((coordinates, len(offsets) - 1), dtype=np.uint32)
    # Runs of whole sets that stay in the processor's cache for all coordinates.
    run = offsets // (1 << 15)
    cuts = [0, *(np.flatnonzero(np.diff(run[:-1])) + 1), len(offsets) - 1]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            part = places[offsets[start]:offsets[end]]
            at = offsets[start:end] - offsets[start]
            for k in range(coordinates):
                out[k, start:end] = np.minimum.reduceat(_ranks(part + np.uint32(k)), at)
    return out.T


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    found, at = shingles(*word_hashes(texts), size)
    return [np.unique(found[a:b]) for a, b in zip(at, at[1:])]


def _key(shingle_set: np.ndarray) -> str:
    return hashlib.blake2b(shingle_set.tobytes(), digest_size=16).hexdigest()


def _fingerprints(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, node, bands`` per row; node is null without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                sets = _shingle_sets(batch.column("text"), size)
                full = [s for s in sets if len(s)]
                band_values = np.zeros((len(sets), bands), dtype=np.int64)
                if full:
                    at = np.concatenate(([0], np.cumsum([len(s) for s in full])))
                    signed = signatures(np.concatenate(full), at, bands * rows)
                    signed = signed.reshape(len(full), bands, rows).astype(np.uint64)
                    value = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(full), bands))
                    for r in range(rows):
                        value = mix(value * np.uint64(1 << 32) ^ value ^ signed[:, :, r])
                    band_values[[i for i, s in enumerate(sets) if len(s)]] = value.view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), batch.column("text_hash"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_key(s) if len(s) else None for s in sets], pa.string()),
                    pa.array(list(band_values), pa.list_(pa.int64())),
                ], names=["doc_id", "text_hash", "n_shingles", "node", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, f"doc_id {kind}, text_hash bigint, n_shingles bigint, node string, bands array<bigint>")


def _texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, text`` for ``nodes (node, doc_id, text_hash)``, one row each."""
    wanted = nodes.select("node", F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    found = docs.select("doc_id", "text").join(
        wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("hash")))
    return found.select("node", "text")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs (a, b)`` of nodes whose full shingle sets are similar enough."""
    one = texts.select(F.col("node").alias("a"), F.col("text").alias("text"))
    other = texts.select(F.col("node").alias("b"), F.col("text").alias("other"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: dict[str, np.ndarray] = {}
        for whole in batches:
            for batch in text_slices(whole):
                right = _shingle_sets(batch.column("other"), size)
                left = batch.column("a").to_pylist()
                new = {a: i for i, a in enumerate(left) if a not in last}
                made = _shingle_sets(batch.column("text").take(pa.array(new.values(), pa.int64())), size)
                sets = {a: last[a] for a in left if a in last} | dict(zip(new, made))
                keep = []
                for a, b in zip(left, right):
                    both = len(np.intersect1d(sets[a], b, assume_unique=True))
                    keep.append(100 * both >= percent * (len(sets[a]) + len(b) - both))
                last = {left[-1]: sets[left[-1]]}
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    joined = pairs.join(other, "b").join(one, "a").select("a", "b", "text", "other")
    return joined.mapInArrow(run, "a string, b string")


def _remaining_links(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between the components that share a bucket.

    ``members (bucket, node, label)`` are the nodes of each bucket with their
    components so far. A bucket's largest component is connected already, so only
    the nodes outside it are compared with all. Both sides are dealt out in
    blocks; a task compares two blocks at a time and reports one link for a node
    and a component, however many there are.
    """
    spread = members.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("size"))
    spread = spread.groupBy("bucket").agg(F.max_by("label", F.struct("size", "label")).alias("main"),
                                          F.max("size").alias("largest"), F.sum("size").alias("all")).where("largest < all")
    rest_blocks = F.ceil((F.col("all") - F.col("largest")) / REST_BLOCK).cast("int")
    all_blocks = F.ceil(F.col("all") / MEMBER_BLOCK).cast("int")
    opened = members.join(spread, "bucket").withColumns({"rest_blocks": rest_blocks, "all_blocks": all_blocks})
    block = F.xxhash64("node")
    probes = opened.where("label != main").select(
        "bucket", "node", "label", F.lit(True).alias("probe"), F.pmod(block, "rest_blocks").cast("int").alias("x"),
        F.explode(F.sequence(F.lit(0), F.col("all_blocks") - 1)).alias("y"))
    others = opened.select(
        "bucket", "node", "label", F.lit(False).alias("probe"),
        F.explode(F.sequence(F.lit(0), F.col("rest_blocks") - 1)).alias("x"), F.pmod(block, "all_blocks").cast("int").alias("y"))
    placed = probes.union(others).select(F.xxhash64("bucket", "x", "y").alias("block"), "node", "label", "probe")

    def run(table: pa.Table) -> pa.Table:
        frame = table.select(["block", "node", "label", "probe"]).to_pandas()
        nodes, first = np.unique(frame["node"].to_numpy(dtype=str), return_index=True)
        sets: list[np.ndarray] = []
        for batch in table.select(["text"]).take(pa.array(first)).to_batches():
            for part in text_slices(batch):
                sets += _shingle_sets(part.column("text"), size)
        a, b = [], []
        for _, part in frame.groupby("block"):
            probes, others = part[part["probe"]], part[~part["probe"]]
            if probes.empty or others.empty:
                continue
            theirs = [sets[i] for i in np.searchsorted(nodes, others["node"].to_numpy(dtype=str))]
            lengths = np.array([len(s) for s in theirs])
            known, place = np.unique(np.concatenate(theirs), return_inverse=True)
            at = np.cumsum(lengths) - lengths
            for node, label in zip(probes["node"], probes["label"]):
                own = sets[int(np.searchsorted(nodes, node))]
                held = np.isin(known, own, assume_unique=True)
                both = np.add.reduceat(held[place].astype(np.int64), at)
                linked = others[(100 * both >= percent * (len(own) + lengths - both)) & (others["label"] != label).to_numpy()]
                linked = linked.drop_duplicates("label")["node"]
                a += [node] * len(linked)
                b += list(linked)
        return pa.table({"a": pa.array(a, pa.string()), "b": pa.array(b, pa.string())})

    # Small blocks travel together, so that a group is worth starting.
    cell = F.pmod(F.col("block"), F.lit(max(1, placed.count() // MEMBER_BLOCK)))
    return placed.join(texts, "node").groupBy(cell.alias("cell")).applyInArrow(run, "a string, b string")


def near_duplicates(docs: DataFrame, work: Workspace, shingle_words: int = SHINGLE_WORDS,
                    percent: int = SIMILARITY_PERCENT, bands: int = BANDS,
                    band_rows: int = BAND_ROWS, leader_rounds: int = 2) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, kept`` per row of ``docs (doc_id, text)``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``shingle_words``-word shingles is at least ``percent`` %. A component's id is
    its smallest doc_id, and that document is kept. Documents without words link
    with nothing. Null ids take part and are never the smallest; a component of
    null ids only has a null id and is kept. Repeated rows give repeated rows.
    Pairs at the threshold are missed with a probability of
    ``(1 - (percent / 100) ** band_rows) ** bands``, 7 in a million by default.
    """
    rows = work.save(_fingerprints(docs, shingle_words, bands, band_rows), "fingerprints")
    worded = rows.where("node is not null")
    nodes = worded.groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.min("doc_id").alias("low"),
        F.max("n_shingles").alias("n"), F.first("bands").alias("bands"))
    nodes = work.save(nodes.select("node", "first.*", "low", "n", "bands"), "nodes")
    placed = nodes.select("node", "n", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = work.save(placed.join(shared.select("bucket"), "bucket"), "members")
    texts = work.save(_texts_of(docs, nodes.join(members.select("node").distinct(), "node", "left_semi")), "texts")

    labels = None
    for turn in range(leader_rounds + 1):
        current = (members.withColumn("label", F.col("node")) if labels is None else
                   members.join(labels, "node", "left").withColumn("label", F.coalesce("component", "node")))
        current = current.select("bucket", "node", "n", "label")
        if turn < leader_rounds:
            order = F.col("node") if turn == 0 else F.xxhash64("node", F.lit(turn))
            leaders = current.groupBy("bucket").agg(
                F.min_by(F.struct("node", "n", "label"), order).alias("leader"),
                (F.min("label") != F.max("label")).alias("open")).where("open")
            pairs = current.join(leaders.select("bucket", F.col("leader.node").alias("a"),
                                                F.col("leader.n").alias("m"),
                                                F.col("leader.label").alias("other")), "bucket")
            pairs = pairs.where(f"label != other and 100 * least(n, m) >= {percent} * greatest(n, m)")
            found = _confirmed(pairs.select("a", F.col("node").alias("b")).distinct(), texts, shingle_words, percent)
        else:
            found = _remaining_links(work.save(current, "labelled"), texts, shingle_words, percent)
        found = work.save(found, "links")
        if labels is None or not found.isEmpty():
            # Earlier links are as good as the stars they made.
            stars = found if labels is None else found.union(labels.toDF("a", "b"))
            labels = connected_components(stars, work)

    ids = nodes.select("node", "low").join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    lowest = ids.groupBy("component").agg(F.min("low").alias("component_id"))
    ids = ids.join(lowest, "component").select("node", "component_id")
    out = rows.join(ids, "node", "left").withColumn(
        "component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return out.select("doc_id", "text_hash", "n_shingles", "component_id",
                      F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's near-duplicate component, and whether it is the one to keep."""
    found = near_duplicates(documents(spark, root), Workspace(spark, "near-duplicates"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; columns stay as they are.

    Documents are near duplicates from a similarity of 80 %. Of rows repeated
    whole, one stays. Documents without words all stay.
    """
    # With 24 bands, pairs at this threshold are missed 3 times in a million.
    found = near_duplicates(docs, Workspace(spark, "near-duplicates"), percent=80, bands=24)
    kept = found.where("kept").groupBy("doc_id", "text_hash").agg(
        F.when(F.max("n_shingles") > 0, 1).otherwise(F.count(F.lit(1))).alias("copies"))
    return repeat_documents(docs, kept)

"""Near-duplicate embeddings by cross-polytope hashing, confirmed in double precision.

A vector is turned by fast Hadamard transforms with random signs; its hash is the
signed axis it then lies closest to. Several such hashes name a bucket, and every
vector also enters the buckets of its next-best axis (multiprobe). Pairs that meet
in a bucket are compared by cosine. A pair is counted only where it meets first, so
link counts are exact over all pairs found. Equal vectors are one node, and large
buckets are compared in blocks, each by one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.llm.components import connected_components
from lakelayer.llm.corpus import Workspace

SIMILARITY = 0.95
TABLES = 10
AXES = 2
BLOCK = 512
SEED = 11


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row (a power of two long)."""
    rows, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(rows, -1, 2, half)
        x = np.concatenate((x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]), axis=2)
        half *= 2
    return x.reshape(rows, width)


def bucket_codes(vectors: np.ndarray, tables: int, axes: int, seed: int) -> np.ndarray:
    """Bucket numbers (vectors x tables x 1 + axes): the vector's own, then one per next-best axis."""
    width = 1 << max(1, int(vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    random = np.random.Generator(np.random.PCG64(seed))
    out = np.empty((len(vectors), tables, 1 + axes), dtype=np.int64)
    rows = np.arange(len(vectors))
    for table in range(tables):
        best, second = [], []
        for _ in range(axes):
            x = padded
            for _ in range(3):
                x = _hadamard(x * random.choice([-1.0, 1.0], width))
            size = np.abs(x)
            first = size.argmax(axis=1)
            best.append(2 * first + (x[rows, first] > 0))
            size[rows, first] = -1
            first = size.argmax(axis=1)
            second.append(2 * first + (x[rows, first] > 0))
        for probe in range(1 + axes):
            code = np.full(len(vectors), table, dtype=np.int64)
            for axis in range(axes):
                code = code * (2 * width) + (second if probe == axis + 1 else best)[axis]
            out[:, table, probe] = code
    return out


def _nodes(vectors: DataFrame, tables: int, axes: int, seed: int) -> DataFrame:
    """``vec_id, node, unit, codes`` per row; node is null for vectors that link with nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [None if v is None or None in v else np.array(v, dtype=np.float64)
                     for v in batch.column("embedding").to_pylist()]
            found = [None if v is None or not np.isfinite(v).all() or not v.any() else v for v in found]
            # Scaling by the largest component first keeps squares within range.
            unit = [None if v is None else (w := v / np.abs(v).max()) / np.sqrt(w @ w) for v in found]
            codes: list = [None] * len(unit)
            for width in {len(v) for v in unit if v is not None}:
                rows = [i for i, v in enumerate(unit) if v is not None and len(v) == width]
                made = bucket_codes(np.stack([unit[i] for i in rows]), tables, axes, seed)
                for i, code in zip(rows, made.reshape(len(rows), -1)):
                    codes[i] = code
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"),
                pa.array([None if v is None else hashlib.blake2b(v.tobytes(), digest_size=16).hexdigest() for v in unit], pa.string()),
                pa.array(unit, pa.list_(pa.float64())), pa.array(codes, pa.list_(pa.int64())),
            ], names=["vec_id", "node", "unit", "codes"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(
        run, f"vec_id {kind}, node string, unit array<double>, codes array<bigint>")


def _compare(table: pa.Table, similarity: float) -> pa.Table:
    """Link counts and local components of the block pairs in ``table``."""
    frame = table.to_pandas()
    nodes, links, lows = [], [], []
    for _, part in frame.groupby(["bucket", "x", "y", "width"]):
        left, right = part[part["side"] != 2], part[part["side"] != 1]
        if left.empty or right.empty:
            continue
        a, b = np.stack(left["unit"]), np.stack(right["unit"])
        i, j = np.nonzero(a @ b.T >= similarity)
        own, other = left["node"].to_numpy(), right["node"].to_numpy()
        within = left["side"].iloc[0] == 0
        keep = (i < j) if within else own[i] != other[j]
        i, j = i[keep], j[keep]
        # Count a pair in the smallest bucket that both are in.
        ca, cb = np.stack(left["codes"])[i], np.stack(right["codes"])[j]
        first = np.full(len(i), np.iinfo(np.int64).max)
        for column in range(ca.shape[1]):
            shared = (cb == ca[:, column:column + 1]).any(axis=1)
            first = np.where(shared, np.minimum(first, ca[:, column]), first)
        keep = first == part["bucket"].iloc[0]
        i, j = i[keep], j[keep]
        if not len(i):
            continue
        names, place = np.unique(np.concatenate((own[i], other[j])).astype(str), return_inverse=True)
        p, q = place[:len(i)], place[len(i):]
        copies = np.zeros(len(names), dtype=np.int64)
        np.add.at(copies, p, right["copies"].to_numpy()[j])
        np.add.at(copies, q, left["copies"].to_numpy()[i])
        low = np.arange(len(names))
        while True:
            before = low.copy()
            np.minimum.at(low, p, low[q])
            np.minimum.at(low, q, low[p])
            if (low == before).all():
                break
        nodes += list(names)
        links += list(copies)
        lows += list(names[low])
    return pa.table({"node": pa.array(nodes, pa.string()), "links": pa.array(links, pa.int64()), "low": pa.array(lows, pa.string())})


def _block_pairs(nodes: DataFrame) -> DataFrame:
    """``node, bucket, x, y, side, cell``: the block pairs that ``nodes (node, codes)`` take part in.

    Block pairs (x, y), x <= y, cover all pairs of a bucket. A block meets itself
    (side 0), later ones (1) and earlier ones (2). A cell holds a few block pairs,
    however large the buckets are.
    """
    placed = nodes.select("node", F.explode(F.array_distinct("codes")).alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"),
                                         F.count(F.lit(1)).alias("size")).where("size > 1")
    placed = placed.join(sizes, "bucket").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("x"), F.greatest("block", other).alias("y"),
        F.when(other == F.col("block"), 0).when(other > F.col("block"), 1).otherwise(2).alias("side")))
    # Every node is dealt out once per block of its bucket. Small buckets travel
    # together, so that a group is worth starting.
    dealt = sizes.agg(F.sum(F.col("size") * F.col("blocks"))).first()[0] or 0
    cell = F.pmod(F.xxhash64("bucket", "x", "y"), F.lit(max(1, dealt // BLOCK)))
    return placed.select("node", "bucket", F.explode(meets).alias("m")).select("node", "bucket", "m.*").withColumn("cell", cell)


def near_duplicate_vectors(vectors: DataFrame, work: Workspace, similarity: float = SIMILARITY, tables: int = TABLES,
                           axes: int = AXES, seed: int = SEED) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` per row of ``vectors (vec_id, embedding)``.

    Links join vectors whose cosine is at least ``similarity``; ``n_links`` counts
    the other rows linked directly, equal rows included. A component's id is its
    smallest vec_id. Vectors that are null, empty or zero, or hold a null or
    non-finite component, link with nothing; nor do vectors of different lengths.
    """
    rows = work.save(_nodes(vectors, tables, axes, seed), "units")
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("low"), F.first("unit").alias("unit"), F.first("codes").alias("codes"))
    nodes = work.save(nodes, "nodes")
    pairs = _block_pairs(nodes).join(nodes.select("node", "copies", "unit", "codes", F.size("unit").alias("width")), "node")
    found = work.save(pairs.groupBy("cell").applyInArrow(
        lambda table: _compare(table, similarity), "node string, links bigint, low string"), "links")
    labels = connected_components(found.select(F.col("node").alias("a"), F.col("low").alias("b")), work)
    ids = (nodes.select("node", "copies", "low").join(labels, "node", "left")
           .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
           .withColumn("component", F.coalesce("component", "node")))
    lowest = ids.groupBy("component").agg(F.min("low").alias("component_id"))
    ids = ids.join(lowest, "component").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.select("vec_id", "node").join(ids, "node", "left").withColumn(
        "component_id", F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), "component_id",
                      F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's near-duplicate links and component, over the whole table."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    return near_duplicate_vectors(vectors, Workspace(spark, "vectors"))

"""Grouping, deduplication and top-n operators.

All aggregates here are plain ``groupBy`` aggregates, which Spark computes
partially before the shuffle: a hot key is first reduced inside each task,
so a key holding a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Earliest load mark; no load looks before it.
MARK_FLOOR = datetime(2012, 8, 30, tzinfo=timezone.utc)


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def aggregate(df: DataFrame, keys: Sequence[str], specs: Mapping[str, Column]) -> DataFrame:
    """Several aggregates in one pass: ``{"alias": F.count("x"), ...}``."""
    return df.groupBy(*keys).agg(*[expr.alias(alias) for alias, expr in specs.items()])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (nulls equal)."""
    return df.distinct()


def build_dimension(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``; nulls compare equal, text exactly."""
    return df.select(*cols).distinct()


def dedupe_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep the first row per key under ``order_by`` (null keys form one group).

    Written as ``min`` of a struct led by the ordering columns, which Spark
    aggregates partially on the map side; a window would sort every row of a
    key in one task. ``order_by`` must make rows unique within a key for the
    result to be deterministic.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    payload = [c for c in df.columns if c not in keys]
    ordered = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order_cols)],
                       *[F.col(f"`{c}`") for c in payload])
    first = df.groupBy(*keys).agg(F.min(ordered).alias("__first"))
    return first.select(*keys, *[F.col(f"__first.`{c}`").alias(c) for c in payload]).select(
        *df.columns)


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str | None = None, salt_buckets: int = 64,
                    salt_on: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows of each group under ``order`` (which must be total).

    Two rounds keep any group from being sorted whole in one task: rows are
    spread over ``salt_buckets`` sub-groups by a hash of ``salt_on`` (default:
    every column), the top ``n`` of each sub-group survive, and the final
    ranking sees at most ``n × salt_buckets`` rows per group.
    """
    salt_cols = list(salt_on) if salt_on is not None else df.columns
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in salt_cols]),
                                            F.lit(salt_buckets)))
    w1 = Window.partitionBy(*groups, "__salt").orderBy(*order)
    local = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= n)
    w2 = Window.partitionBy(*groups).orderBy(*order)
    ranked = local.drop("__salt", "__r").withColumn("__rank", F.row_number().over(w2))
    ranked = ranked.where(F.col("__rank") <= n)
    if rank_col:
        return ranked.withColumnRenamed("__rank", rank_col)
    return ranked.drop("__rank")


def high_water_mark(marks: DataFrame, col: str, floor: datetime = MARK_FLOOR,
                    extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One row: the latest ``col`` of ``marks`` but never before ``floor``.

    ``extra`` adds further aggregates of the same pass, e.g. a file count.
    """
    floor_lit = F.lit(floor).cast("timestamp")
    others = [expr.alias(name) for name, expr in (extra or {}).items()]
    return marks.agg(F.greatest(F.max(col), floor_lit).alias("mark"), *others)


def approx_quantiles(df: DataFrame, keys: Sequence[str], col: str,
                     quantiles: Iterable[float], names: Sequence[str],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group: exact count ``n`` and approximate quantiles of ``col``.

    Greenwald-Khanna sketches merge partially per task, with rank error at
    most ``1/accuracy`` of the group size; each result is a value of the group.
    """
    qs = list(quantiles)
    approx = F.percentile_approx(col, qs, accuracy)
    out = df.groupBy(*keys).agg(F.count(col).alias("n"), approx.alias("__q"))
    return out.select(*keys, "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])

"""Column profiles and descriptive statistics as tables.

Each profile is a single aggregation pass over the input (partial aggregates
per task, one tiny final row) followed by an unpivot of that one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelayer.functions.scalars import nan_to_null


def _q(path: Sequence[str]) -> Column:
    return F.col(".".join(f"`{p}`" for p in path))


def _present(field: T.StructField, ref: Column, nan_is_missing: bool) -> Column:
    if nan_is_missing and isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.count(nan_to_null(ref))
    return F.count(ref)


def profile(df: DataFrame, nested: bool = False, nan_is_missing: bool = True) -> DataFrame:
    """Per column: ``column_name, data_type, rows, non_null``.

    ``nested`` also reports every struct field at any depth under its dotted
    path; arrays are not descended. A nested field counts as non-null only
    when it and all its parents are non-null. With ``nan_is_missing`` a NaN
    does not count as a value.
    """
    entries: list[tuple[str, str, Column]] = []

    def walk(fields: Sequence[T.StructField], prefix: list[str]) -> None:
        for field in fields:
            path = [*prefix, field.name]
            ref = _q(path)
            entries.append((".".join(path), field.dataType.simpleString(),
                            _present(field, ref, nan_is_missing)))
            if nested and isinstance(field.dataType, T.StructType):
                walk(field.dataType.fields, path)

    walk(df.schema.fields, [])
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[expr.alias(f"__c{i}") for i, (_, _, expr) in enumerate(entries)])
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(dtype).alias("data_type"),
                              F.col("__rows").alias("rows"), F.col(f"__c{i}").alias("non_null"))
                     for i, (name, dtype, _) in enumerate(entries)])
    return counts.select(F.inline(rows))


def exact_quantiles(df: DataFrame, cols: Sequence[str], quantiles: Sequence[float],
                    name_col: str = "column_name", buckets: int | None = None) -> DataFrame:
    """Exact quantiles (linear interpolation between closest ranks) of several columns.

    Distributed selection, never a whole column in one task: values are counted
    per distinct value (partial aggregation) and spread over ``buckets`` value
    ranges per column, cut at approximate quantiles (a few split points per
    column, fetched once, so every branch of the plan buckets identically).
    The ranges' totals (at most ``columns × buckets`` rows, broadcast) tell which
    ranges hold a wanted rank. Only their values are sorted and counted up to
    find it. Nulls and NaN are ignored. Returns ``name_col, n, q0, q1, ...``.
    """
    spark = df.sparkSession
    parts = buckets or min(1024, max(2, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("c"), nan_to_null(F.col(f"`{c}`").cast("double")).alias("v"))
        for c in cols]))).where(F.col("v").isNotNull())
    freq = long.groupBy("c", "v").agg(F.count(F.lit(1)).alias("k"))
    probs = [i / parts for i in range(1, parts)]
    split_rows = freq.groupBy("c").agg(
        F.percentile_approx("v", probs, 1000).alias("b")).collect()
    bucket = F.lit(0)
    for row in split_rows:
        cuts = F.array(*[F.lit(float(x)) for x in sorted(set(row["b"] or []))])
        bucket = F.when(F.col("c") == row["c"],
                        F.size(F.filter(cuts, lambda x: x <= F.col("v")))).otherwise(bucket)
    ranged = freq.withColumn("pid", bucket)
    totals = ranged.groupBy("c", "pid").agg(F.sum("k").alias("t"))
    offsets = totals.select(
        "c", "pid",
        F.coalesce(F.sum("t").over(Window.partitionBy("c").orderBy("pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("off"),
        F.sum("t").over(Window.partitionBy("c")).alias("n"), "t")
    holds = F.lit(False)
    for q in quantiles:
        pos = F.lit(float(q)) * (F.col("n") - 1)
        holds = holds | ((F.ceil(pos) >= F.col("off")) & (F.floor(pos) < F.col("off") + F.col("t")))
    within = ranged.join(F.broadcast(offsets.where(holds).drop("t")), ["c", "pid"]).withColumn("cum", F.sum("k").over(
        Window.partitionBy("c", "pid").orderBy("v")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ranks = within.select(
        "c", "v", "n", (F.col("cum") + F.col("off") - F.col("k")).alias("first"),
        (F.col("cum") + F.col("off") - 1).alias("last"))
    picks: list[Column] = []
    wanted = F.lit(False)
    for i, q in enumerate(quantiles):
        pos = F.lit(float(q)) * (F.col("n") - 1)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            covers = (F.col("first") <= rank) & (rank <= F.col("last"))
            wanted = wanted | covers
            picks.append(F.max(F.when(covers, F.col("v"))).alias(f"{side}{i}"))
    chosen = ranks.where(wanted).groupBy("c").agg(F.max("n").alias("n"), *picks)
    out = [F.col("c").alias(name_col), "n"]
    for i, q in enumerate(quantiles):
        pos = F.lit(float(q)) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        out.append((F.col(f"lo{i}") + frac * (F.col(f"hi{i}") - F.col(f"lo{i}"))).alias(f"q{i}"))
    return chosen.select(*out)


def describe(df: DataFrame, cols: Sequence[str] | None = None,
             name_col: str = "column_name") -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column.

    Quartiles interpolate linearly between closest ranks (1, 2, 3, 4 give
    1.75, 2.5, 3.25), computed by :func:`exact_quantiles`. Nulls and NaN are
    ignored; deviation is null below two values.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields
                if isinstance(f.dataType, T.NumericType)]
    values = df.select(*[nan_to_null(F.col(f"`{c}`").cast("double")).alias(f"__v{i}")
                         for i, c in enumerate(cols)])
    aggs: list[Column] = []
    for i, _ in enumerate(cols):
        v = F.col(f"__v{i}")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"),
                 F.stddev_samp(v).alias(f"std{i}"), F.min(v).alias(f"min{i}"),
                 F.max(v).alias(f"max{i}")]
    one = values.agg(*aggs)
    moments = one.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias(name_col), F.col(f"n{i}").alias("count"),
        F.col(f"mean{i}").alias("mean"), F.col(f"std{i}").alias("std"),
        F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
        for i, c in enumerate(cols)])))
    quartiles = exact_quantiles(df, cols, [0.25, 0.5, 0.75], name_col).select(
        name_col, F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"))
    joined = moments.join(F.broadcast(quartiles), name_col, "left")
    return joined.select(name_col, "count", "mean", "std", "min", "q25", "q50", "q75", "max")

"""Period averages attached to every row.

For each measure and period grain, the mean of the measure's non-null values
over all rows sharing the entity and the grain's calendar keys is attached to
each row. These are whole-period means, not rolling ones.

Rather than one window per grain over the rows (each a sort of every row of
an entity in a single task, however hot that entity is), sums and counts are
aggregated once at the finest common grain, with map-side partial
aggregation; coarser grains are windows over that small table (one row per
entity and period); and the averages return to the rows in one join. Sums are exact decimals, so the means do not depend on how rows are
spread over tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Exact sum type for measures: 18 decimals, magnitudes to 1e20.
SUM_TYPE = "decimal(38,18)"


def exact_mean(total: Column, count: Column) -> Column:
    """Mean from an exact decimal sum and a count; null when the count is 0."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def period_totals(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Exact sum and count of each measure per ``keys``, as ``__s_<measure>`` and ``__n_<measure>``."""
    sums = [F.sum(F.col(m).cast(SUM_TYPE)).alias(f"__s_{m}") for m in measures]
    return df.groupBy(*keys).agg(*sums, *[F.count(F.col(m)).alias(f"__n_{m}") for m in measures])


def merged_totals(totals: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """One row per ``keys`` from several :func:`period_totals` stacked."""
    return totals.groupBy(*keys).agg(*[F.sum(c).cast(totals.schema[c].dataType).alias(c)
                                       for m in measures for c in (f"__s_{m}", f"__n_{m}")])


def attach_averages(rows: DataFrame, totals: DataFrame, keys: Sequence[str], entity: str, measures: Sequence[str],
                    grains: Mapping[str, Sequence[str]], name: str = "{measure}_{grain}") -> DataFrame:
    """``rows`` with the means that ``totals``, one row per ``keys``, give for every grain."""
    # Coarser grains are windows over the small per-finest-grain table: one
    # row per entity and period, however many readings an entity has.
    averages = []
    for grain, grain_keys in grains.items():
        period = Window.partitionBy(entity, *grain_keys)
        averages += [exact_mean(F.sum(f"__s_{m}").over(period), F.sum(f"__n_{m}").over(period))
                     .alias(name.format(measure=m, grain=grain)) for m in measures]
    return _null_safe_left(rows, totals.select(*keys, *averages), keys)


def period_averages(df: DataFrame, entity: str, measures: Sequence[str],
                    grains: Mapping[str, Sequence[str]],
                    name: str = "{measure}_{grain}", rows: DataFrame | None = None) -> DataFrame:
    """Attach ``name.format(measure=m, grain=g)`` = mean of ``m`` per entity and grain keys.

    ``grains`` maps a grain name to its calendar key columns, for instance
    ``{"daily": ["utc_year", "utc_month", "utc_day"], "monthly": [...], ...}``.
    Keys of different grains need not nest. The means are computed over
    ``df`` and attached to ``rows`` (default ``df``), which must carry the
    entity and key columns; pass deduplicated rows to keep duplicates'
    weight in the means while emitting each distinct row once.
    """
    base_keys = [entity] + sorted({k for keys in grains.values() for k in keys},
                                  key=lambda k: [c for c in df.columns].index(k))
    totals = period_totals(df, base_keys, measures)
    return attach_averages(df if rows is None else rows, totals, base_keys, entity, measures, grains, name)


def _null_safe_left(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` where null keys match; right-side keys are dropped."""
    renamed = right.select(*[F.col(f"`{k}`").alias(f"__k{i}") for i, k in enumerate(keys)],
                           *[F.col(f"`{c}`") for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"`{k}`").eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)])
    return left.join(renamed, cond, "left").drop(*[f"__k{i}" for i in range(len(keys))])

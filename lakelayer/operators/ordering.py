"""Sorts, heads and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Global sort (range-partitioned, so it scales with the data)."""
    return df.orderBy(*keys)


def head(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows under an explicit order."""
    return df.orderBy(*order_by).limit(n)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int = 20,
          rank_col: str | None = "rank") -> DataFrame:
    """The ``k`` first rows under a total order, with their 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    best ``k``), so only ``k × tasks`` rows meet in the final step.
    """
    top = df.orderBy(*order_by).limit(k)
    if not rank_col:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def head_sorted(df: DataFrame, n: int, order_by: Sequence[Column | str],
                by: str) -> DataFrame:
    """Take the first ``n`` rows under ``order_by``, then sort only those by ``by`` (nulls last)."""
    return df.orderBy(*order_by).limit(n).orderBy(F.asc_nulls_last(by))

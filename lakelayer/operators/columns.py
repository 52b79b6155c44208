"""Projections, renames, fills and predicates (one ``select`` or ``filter`` each)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def project(df: DataFrame, mapping: Mapping[str, str | Column] | Iterable[str]) -> DataFrame:
    """Select, reorder and alias: ``{"out": "in.path" or Column}`` or a list of names."""
    if isinstance(mapping, Mapping):
        return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(out)
                           for out, src in mapping.items()])
    return df.select(*[_q(c) for c in mapping])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop columns; unknown names are ignored."""
    return df.drop(*cols)


def drop_index_column(df: DataFrame) -> DataFrame:
    """Drop the unnamed index column an earlier CSV export may have written."""
    return df.drop("_c0", "Unnamed: 0")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping (names with spaces or dots allowed); unknown names ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def recase_columns(df: DataFrame, style: str = "lower") -> DataFrame:
    """Change the case of every column name: ``lower`` or ``title``."""
    change = {"lower": str.lower, "title": str.title, "upper": str.upper}[style]
    return df.toDF(*[change(c) for c in df.columns])


def derive(df: DataFrame, **exprs: Column | Any) -> DataFrame:
    """Add computed columns, literals or copies in one projection."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in exprs.items()})


def require(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any listed column is null (or NaN for floating columns)."""
    return df.dropna(how="any", subset=list(cols))


def fill_nulls(df: DataFrame, value: Any, cols: Iterable[str] | None = None) -> DataFrame:
    """Replace nulls with a sentinel.

    As with Spark's ``na.fill``, columns of another type than the value are
    left alone: a text fill does not touch numbers, structs or arrays.
    """
    return df.na.fill(value, subset=list(cols) if cols is not None else None)


def cast_columns(df: DataFrame, types: Mapping[str, str | T.DataType],
                 safe: bool = True) -> DataFrame:
    """Cast listed columns; ``safe`` gives null for a value that cannot convert."""
    return df.withColumns({c: (_q(c).try_cast(t) if safe else _q(c).cast(t))
                           for c, t in types.items()})


def filter_period(df: DataFrame, year: int, months: Iterable[int] | None = None,
                  year_col: str = "utc_year", month_col: str = "utc_month") -> DataFrame:
    """Rows of one year, optionally limited to some months."""
    cond = F.col(year_col) == F.lit(year)
    if months is not None:
        cond = cond & F.col(month_col).isin(list(months))
    return df.where(cond)


def filter_in(df: DataFrame, col: str, values: Iterable[Any]) -> DataFrame:
    """Rows whose ``col`` is one of ``values``."""
    return df.where(F.col(col).isin(list(values)))


def extract_fields(df: DataFrame, paths: Mapping[str, str], keep: Iterable[str] = ()) -> DataFrame:
    """Lift nested fields by dotted path: ``{"alias": "a.b.c"}``. ``a.*`` expands a struct."""
    cols: list[Column] = [_q(k) for k in keep]
    for alias, path in paths.items():
        cols.append(F.col(path) if path.endswith(".*") else F.col(path).alias(alias))
    return df.select(*cols)


def _flatten_fields(dtype: T.StructType, prefix: list[str], sep: str) -> list[Column]:
    out: list[Column] = []
    for field in dtype.fields:
        path = [*prefix, field.name]
        if isinstance(field.dataType, T.StructType):
            out.extend(_flatten_fields(field.dataType, path, sep))
        else:
            ref = F.col(".".join(f"`{p}`" for p in path))
            out.append(ref.alias(sep.join(path)))
    return out


def flatten(df: DataFrame, sep: str = "_", scalars_first: bool = False) -> DataFrame:
    """Flatten every nested struct into ``parent<sep>child`` columns; lists stay whole.

    ``scalars_first`` lists top-level non-struct columns before the flattened
    struct fields, the column order of a normalised JSON record.
    """
    if not scalars_first:
        return df.select(*_flatten_fields(df.schema, [], sep))
    plain = [f for f in df.schema.fields if not isinstance(f.dataType, T.StructType)]
    nested = [f for f in df.schema.fields if isinstance(f.dataType, T.StructType)]
    return df.select(*_flatten_fields(T.StructType(plain), [], sep),
                     *_flatten_fields(T.StructType(nested), [], sep))

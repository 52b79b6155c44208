"""Tables of raw JSON records that gain a column whenever records bring a new field.

The columns seen so far are logged next to the table. Readers declare them all, so a
field first seen late is null in earlier rows, and no file has to be opened to find them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from lakelayer.operators.columns import flatten
from lakelayer.sources.files import land_snapshot


def _plain(dtype: T.DataType) -> T.DataType | None:
    """The column type of a field that was not declared; None if only nulls were seen.

    Numbers are doubles, so that snapshots with and without fractions agree. What
    varies in kind is kept as text.
    """
    if isinstance(dtype, T.StructType):
        fields = [T.StructField(f.name, kind) for f in dtype if (kind := _plain(f.dataType)) is not None]
        return T.StructType(fields) if fields else None
    if isinstance(dtype, T.ArrayType):
        inner = _plain(dtype.elementType)
        return T.ArrayType(inner) if inner is not None else None
    if isinstance(dtype, T.NullType):
        return None
    if isinstance(dtype, T.NumericType):
        return T.DoubleType()
    return dtype if isinstance(dtype, T.BooleanType) else T.StringType()


def merged_type(known: T.DataType, found: T.DataType) -> T.DataType:
    """``known`` with the fields that only ``found`` has; where both have one, ``known`` decides."""
    if isinstance(known, T.StructType) and isinstance(found, T.StructType):
        others = {f.name: f.dataType for f in found}
        fields = [T.StructField(f.name, merged_type(f.dataType, others.pop(f.name, f.dataType))) for f in known]
        return T.StructType([*fields, *[T.StructField(name, kind) for name, kind in others.items()]])
    if isinstance(known, T.ArrayType) and isinstance(found, T.ArrayType):
        return T.ArrayType(merged_type(known.elementType, found.elementType))
    return known


def record_schema(records: DataFrame, column: str, declared: T.StructType) -> T.StructType:
    """``declared`` and every further field that the JSON objects in ``column`` hold, found in one pass."""
    found = records.select(F.expr(f"schema_of_variant_agg(try_parse_json(`{column}`))")).first()[0]
    if not found or not found.startswith("OBJECT<"):
        return declared
    # Names are quoted where they need it, and only types are written in capitals before a bracket.
    fields = _plain(T.DataType.fromDDL(re.sub(r"\bOBJECT<", "STRUCT<", found)))
    return declared if fields is None else merged_type(declared, fields)


def _schema_log(path: str) -> str:
    return f"{path}/_columns"


def landed_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """All columns that the table at ``path`` has had, or None before its first landing."""
    try:
        logged = spark.read.schema("columns string").parquet(_schema_log(path)).distinct().collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    merged = T.StructType([])
    # Sorted, so that the columns' order does not depend on which snapshot came first.
    for row in sorted(logged):
        merged = merged_type(merged, T._parse_datatype_json_string(row["columns"]))
    return merged


def land_records(records: DataFrame, path: str, declared: T.StructType, column: str = "value",
                 run_ts: str = "run_at", shard: str = "shard") -> None:
    """Land JSON ``records (column, run_ts, shard)`` as one flat snapshot per run hour and shard.

    Fields inside objects become ``<object>_<field>`` columns; lists stay whole.
    ``declared`` fixes the types of known fields. Landing a snapshot again replaces it
    alone. A new field that contradicts an earlier snapshot's type is refused.
    """
    spark = records.sparkSession
    schema = record_schema(records, column, declared)
    rows = records.select(F.from_json(column, schema).alias("r"), run_ts, shard)
    flat = flatten(rows.select("r.*"), scalars_first=True).columns
    rows = flatten(rows.select("r.*", F.struct(run_ts, shard).alias("__carried")), scalars_first=True)
    rows = rows.select(*[f"`{c}`" for c in flat], *[F.col(f"__carried_{c}").alias(c) for c in (shard, run_ts)])
    known = landed_schema(spark, path)
    for field in known or []:
        if field.name in rows.columns and merged_type(rows.schema[field.name].dataType, field.dataType).typeName() != field.dataType.typeName():
            raise ValueError(f"column {field.name} holds {field.dataType.simpleString()} in earlier snapshots")
    if known is None or set(rows.columns) - set(known.names) or merged_type(known, rows.schema) != known:
        # Logged before the rows: a column without rows does no harm, rows without their column would lose it.
        spark.createDataFrame([(rows.schema.json(),)], "columns string").write.mode("append").parquet(_schema_log(path))
    land_snapshot(rows, path, run_ts, shard)


def landed_records(spark: SparkSession, path: str, last: Sequence[str] = ()) -> DataFrame:
    """The table at ``path`` with every column seen so far; those named in ``last`` come last."""
    schema = landed_schema(spark, path)
    names = [n for n in schema.names if n not in last] + [n for n in last if n in schema.names]
    return spark.read.schema(schema).parquet(path).select(*[f"`{n}`" for n in names])

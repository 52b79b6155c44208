"""File, table and JDBC sources and sinks.

Every writer takes its target as an argument; nothing here deletes a path.
Overwrites go through Spark's own commit protocol.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any
from zoneinfo import ZoneInfo

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text that pandas' CSV reader turns into a missing value by default (the
#: empty field is handled separately, through Spark's ``nullValue``).
PANDAS_NA_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# CSV options that keep text intact in both directions: doubled quotes inside
# quoted fields, embedded line breaks, leading and trailing spaces, and the
# difference between an empty string ("") and a missing value (empty field).
#: Placeholder a quoted empty field is read as, so that Spark does not fold
#: it into null; it becomes the empty string again right after the scan.
_EMPTY_MARK = "\ue000"
_CSV_READ = {"header": "true", "escape": '"', "quote": '"',
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "nullValue": "", "emptyValue": _EMPTY_MARK}
_CSV_WRITE = {"header": "true", "escape": '"', "quote": '"', "quoteAll": "false",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
              "nullValue": "", "emptyValue": '""'}


# ------------------------------------------------------------------ readers
def read_input(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """One input table stored as ``<root>/<name>.parquet``."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None,
             na_values: Iterable[str] | None = PANDAS_NA_TOKENS,
             multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header row the way pandas reads them.

    The text is scanned as strings first; NA-like tokens become null and only
    then are columns cast to the declared types, with ``try_cast`` so a dirty
    value gives null instead of failing the job. ``multi_line`` allows quoted
    line breaks but keeps each file in one split; pass False for large files
    known to hold none.
    """
    reader = spark.read.options(**_CSV_READ).option("multiLine", str(multi_line).lower())
    if schema is None:
        raw = reader.option("inferSchema", "false").csv(path)
        target = None
    else:
        text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema])
        raw = reader.schema(text_schema).csv(path)
        target = schema
    tokens = list(na_values or [])

    def clean(name: str) -> Column:
        col = F.col(f"`{name}`")
        col = F.when(col == F.lit(_EMPTY_MARK), F.lit("")).otherwise(col)
        if tokens:
            col = F.when(col.isin(tokens), F.lit(None).cast("string")).otherwise(col)
        return col

    cols = []
    for field in (target or raw.schema):
        expr = clean(field.name)
        if target is not None and not isinstance(field.dataType, T.StringType):
            expr = expr.try_cast(field.dataType)
        cols.append(expr.alias(field.name))
    return raw.select(*cols)


def na_text_to_null(df: DataFrame, tokens: Iterable[str] = PANDAS_NA_TOKENS) -> DataFrame:
    """``df`` with NA-like text in its string columns read as missing, as ``read_csv`` does."""
    names = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.withColumns({n: F.when(~F.col(f"`{n}`").isin(list(tokens)), F.col(f"`{n}`")) for n in names})


def read_json(spark: SparkSession, path: str | list[str],
              schema: T.StructType | None = None) -> DataFrame:
    """Line-delimited JSON, with a declared schema when one is given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str | list[str],
                 schema: T.StructType | None = None) -> DataFrame:
    """A whole Parquet directory (partition discovery included)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*([path] if isinstance(path, str) else path))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | None = None) -> DataFrame:
    """A table by path in any installed format (``parquet``, ``delta``, ``orc``...)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_modified_after(spark: SparkSession, path: str, since: Any, schema: T.StructType,
                        fmt: str = "parquet") -> DataFrame:
    """Only the files under ``path`` modified strictly after ``since``.

    ``since`` is a ``datetime`` or ISO text read in the session time zone.
    The schema is required: with no matching file there is nothing to infer from.
    """
    if getattr(since, "tzinfo", None) is not None:
        zone = ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
        since = since.astimezone(zone)
    text = since.strftime("%Y-%m-%dT%H:%M:%S.%f") if hasattr(since, "strftime") else str(since)
    return (spark.read.format(fmt).schema(schema)
            .option("recursiveFileLookup", "true")
            .option("modifiedAfter", text).load(path))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path`` as a table: (path, length, modificationTime).

    The content column is never selected, so no file body is read. Hidden
    files (``_`` or ``.`` prefix) are skipped, as every file source does.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(path).select("path", "length", "modificationTime"))


def read_partitions(spark: SparkSession, root: str, fmt: str = "parquet",
                    schema: T.StructType | None = None, **values: Any) -> DataFrame:
    """A ``key=value`` partitioned table, pruned to the given partition values."""
    df = read_table(spark, root, fmt, schema)
    for key, value in values.items():
        if isinstance(value, (list, tuple, set)):
            df = df.where(F.col(key).isin(list(value)))
        else:
            df = df.where(F.col(key) == F.lit(value))
    return df


def coordinates_by_position(df: DataFrame, shard: Column | str = "shard",
                            lat_pos: int = 2, lon_pos: int = 3) -> DataFrame:
    """Take latitude and longitude by column position from a coordinate list.

    Coordinate lists carry two leading id columns; the third and fourth are
    latitude and longitude whatever their header says.
    """
    cols = df.columns
    shard_col = F.col(shard) if isinstance(shard, str) else shard
    return df.select(
        shard_col.cast("int").alias("shard"),
        F.col(f"`{cols[lat_pos]}`").try_cast("double").alias("latitude"),
        F.col(f"`{cols[lon_pos]}`").try_cast("double").alias("longitude"),
    )


def read_coordinates(spark: SparkSession, path: str, shard_pattern: str = r"(\d+)",
                     lat_pos: int = 2, lon_pos: int = 3) -> DataFrame:
    """Every per-shard coordinate list under ``path`` as ``(shard, latitude, longitude)``.

    Lists are CSV files with a header; latitude and longitude are taken by
    position. The shard number is the first match of ``shard_pattern`` in the
    file name, so all shards are read in one scan.
    """
    raw = read_csv(spark, path, na_values=PANDAS_NA_TOKENS, multi_line=False)
    shard = F.regexp_extract(F.col("_metadata.file_name"), shard_pattern, 1).try_cast("int")
    return coordinates_by_position(raw.withColumn("__shard", shard), "__shard", lat_pos, lon_pos)


# ------------------------------------------------------------------ writers
#: The least data for which a partitioned write uses another task.
WRITE_TASK_BYTES = "16KB"
_LEAST_TASK = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


@contextmanager
def many_writers(df: DataFrame) -> Iterator[None]:
    """Let a partitioned write of ``df`` keep many tasks even when it holds little data.

    Its cost lies in the files it opens, one for each partition value. Merged by size
    alone, small data would leave thousands of them to one task. Holds for this write only.
    """
    conf = df.sparkSession.conf
    before = conf.get(_LEAST_TASK)
    conf.set(_LEAST_TASK, WRITE_TASK_BYTES)
    try:
        yield
    finally:
        conf.set(_LEAST_TASK, before)


def write_csv(df: DataFrame, path: str, partition_by: Iterable[str] = (),
              mode: str = "overwrite") -> None:
    """CSV with a header and no index column; text round-trips unchanged."""
    by = list(partition_by)
    writer = (df.hint("rebalance", *by) if by else df).write.options(**_CSV_WRITE).mode(mode)
    if by:
        writer = writer.partitionBy(*by).option("partitionOverwriteMode", "dynamic")
    with many_writers(df):
        writer.csv(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                num_files: int | None = None, mode: str = "overwrite") -> None:
    """Replace an unpartitioned table, optionally as exactly ``num_files`` files."""
    out = df.repartition(num_files) if num_files else df
    out.write.format(fmt).mode(mode).save(path)


def write_partitioned(df: DataFrame, path: str, by: Iterable[str], fmt: str = "parquet",
                      dynamic: bool = True, mode: str = "overwrite") -> None:
    """Write a table partitioned by ``by``.

    Rows are rebalanced on the partition columns first, so each partition is
    written by few tasks; adaptive execution splits a hot partition value
    over several tasks instead of one. With ``dynamic`` an overwrite replaces
    only the partitions present in ``df``.
    """
    by = list(by)
    writer = df.hint("rebalance", *by).write.format(fmt).mode(mode).partitionBy(*by)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    with many_writers(df):
        writer.save(path)


def append_table(df: DataFrame, path: str, by: Iterable[str] = (), fmt: str = "parquet") -> None:
    """Append to a table, unpartitioned or partitioned by ``by``."""
    by = list(by)
    writer = (df.hint("rebalance", *by) if by else df).write.format(fmt).mode("append")
    if by:
        writer = writer.partitionBy(*by)
    with many_writers(df):
        writer.save(path)


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
               properties: Mapping[str, str] | None = None, mode: str = "append") -> None:
    """Append to a SQL table over JDBC, creating it when absent, in batches."""
    (df.write.mode(mode).option("batchsize", str(batch_size))
     .jdbc(url, table, mode=mode, properties=dict(properties or {})))


def land_snapshot(df: DataFrame, path: str, run_ts: str = "run_at", shard: str = "shard",
                  fmt: str = "parquet") -> None:
    """Land one snapshot per run hour and shard.

    The run hour becomes ``year/month/day/hour`` partitions next to ``shard``;
    dynamic overwrite means a rerun within the same hour and shard replaces
    exactly its own snapshot and nothing else.
    """
    ts = F.col(run_ts)
    parts = {"run_year": F.year(ts), "run_month": F.month(ts),
             "run_day": F.dayofmonth(ts), "run_hour": F.hour(ts)}
    by = [*parts, shard]
    write_partitioned(df.withColumns(parts), path, by, fmt=fmt, dynamic=True)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Every landed Parquet snapshot under ``path`` with their schemas merged.

    A column that some snapshots lack is null in their rows; a column that
    only newer snapshots carry is added.
    """
    return spark.read.option("mergeSchema", "true").parquet(path)


def write_many(base: DataFrame,
               outputs: Mapping[str, tuple[Callable[[DataFrame], DataFrame],
                                           Callable[[DataFrame, str], None]]],
               level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> dict[str, str]:
    """Derive several tables from one persisted frame and write each.

    ``outputs`` maps a target path to ``(derive, write)``. The base is
    persisted once and released afterwards even when a write fails. If an
    executor holding cached blocks is lost, Spark recomputes them from lineage.
    """
    base.persist(level)
    try:
        for path, (derive, write) in outputs.items():
            write(derive(base), path)
    finally:
        base.unpersist()
    return {path: path for path in outputs}

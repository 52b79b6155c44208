"""Object-created notices → one row per landed object, with decoded keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayer.functions.scalars import decode_key, landing_key

#: Where notified air files are copied to in the bronze landing area.
LANDING_PREFIX = "openaqstream/"

_S3 = "struct<bucket: struct<name: string>, object: struct<key: string>>"
_DIRECT = f"struct<Records: array<struct<s3: {_S3}>>>"
_NOTICE = f"struct<Records: array<struct<s3: {_S3}, Sns: struct<Message: string>>>>"


def parseable(body: str = "body"):
    """True when ``body`` is valid JSON."""
    # As the only element of a list, so that text after the value does not pass.
    wrapped = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.size(wrapped) == 1, F.lit(False))


def parse_notices(notices: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every object record of every notice: direct records and records wrapped as
    JSON text in a forwarded message alike. Bodies that are not JSON give no rows."""
    def pair(rec):
        return F.struct(rec["s3"]["bucket"]["name"].alias("bucket"),
                        rec["s3"]["object"]["key"].alias("raw_key"))

    def objects(rec):
        wrapped = F.from_json(rec["Sns"]["Message"], _DIRECT)["Records"]
        return F.when(rec["s3"].isNotNull(), F.array(pair(rec))).otherwise(
            F.transform(F.coalesce(wrapped, F.array()), pair))

    records = F.from_json("body", _NOTICE)["Records"]
    nested = F.transform(F.coalesce(records, F.array()), objects)
    rows = (notices.where(parseable())
            .select("notice_id", *keep, F.explode(F.flatten(nested)).alias("o"))
            .where(F.col("o.raw_key").isNotNull() | F.col("o.bucket").isNotNull()))
    decoded = decode_key(F.col("o.raw_key"))
    return rows.select(
        "notice_id", F.col("o.bucket").alias("bucket"), F.col("o.raw_key").alias("raw_key"),
        decoded.alias("object_key"), F.substring_index(decoded, "/", -1).alias("file_name"),
        landing_key(decoded, LANDING_PREFIX).alias("landing_key"), *keep)


def quarantined(notices: DataFrame) -> DataFrame:
    """Notices whose body cannot be parsed."""
    return notices.where(~parseable()).select("notice_id", "received_at", "body")


def latest_landing(parsed: DataFrame) -> DataFrame:
    """Per landing key, the bucket and key of the latest-received notice naming it."""
    latest = F.max_by(F.struct("bucket", "object_key", "received_at"), F.col("received_at"))
    return parsed.groupBy("landing_key").agg(latest.alias("l")).select(
        "landing_key", "l.bucket", "l.object_key", "l.received_at")

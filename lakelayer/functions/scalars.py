"""Scalar and generator column functions.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str, strict: bool = False) -> Column:
    """ISO 8601 text such as ``2020-01-03T14:22:05Z`` → timestamp (UTC instant).

    Null, empty or unreadable text gives null; ``strict`` raises instead.
    """
    c = _col(c)
    if strict:
        return F.to_timestamp(c)
    # Spark also reads parts of a timestamp, such as a time without its day.
    full = c.cast("string").rlike(r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|UTC|[+-]\d{2}:?\d{2})?\s*$")
    return F.when(full, F.try_to_timestamp(c))


def parse_local_timestamp(c: Column | str, strict: bool = False) -> Column:
    """``YYYY-MM-DD`` (midnight) or ``YYYY-MM-DD HH:MM:SS`` → zone-less timestamp."""
    c = _col(c)
    if strict:
        return c.cast("timestamp_ntz")
    full = c.cast("string").rlike(r"^\s*\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?\s*$")
    return F.when(full, c.try_cast("timestamp_ntz"))


def numeric_text(c: Column | str) -> Column:
    """Decimal number text → finite double; any other text (``nan``, ``1d``) gives null."""
    c = _col(c)
    value = F.when(c.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), c.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def add_date_parts(df: DataFrame, ts: str, parts: Iterable[str] = ("year", "month", "day"),
                   prefix: str = "") -> DataFrame:
    """Add calendar parts of ``ts`` (in the session zone) as int columns."""
    makers = {"year": F.year, "month": F.month, "day": F.dayofmonth, "hour": F.hour}
    return df.withColumns({f"{prefix}{p}": makers[p](F.col(ts)) for p in parts})


def from_epoch(c: Column | str) -> Column:
    """Epoch seconds → timestamp. Read its parts under a UTC session zone."""
    return F.timestamp_seconds(_col(c))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed fractional days from ``start`` to ``end``; 36 hours gives 1.5."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(86_400_000_000.0)


def round_coordinate(c: Column | str, places: int = 4) -> Column:
    """Round half away from zero to ``places`` decimals, on the decimal value.

    Doubles are cast to ``decimal(38,30)`` first, so ties round the same way
    whatever the binary expansion of the double is. Result is a decimal; cast
    it to double for storage or format it for keys.
    """
    return F.round(_col(c).cast("decimal(38,30)"), places)


def time_key(year: Column | str, month: Column | str, day: Column | str,
             hour: Column | str) -> Column:
    """Unpadded hourly key ``2022-8-5-3``; null parts are skipped."""
    return F.concat_ws("-", *(_col(x).cast("string") for x in (year, month, day, hour)))


def location_key(lat: Column | str, lon: Column | str, fixed: bool = True,
                 places: int = 4) -> Column:
    """``"<lat>, <lon>"`` of the rounded coordinates.

    ``fixed`` prints exactly ``places`` decimals (``41.5000``, ``0.0000`` for a
    tiny negative). ``fixed=False`` prints the rounded double's shortest text,
    scientific below 0.001 (``41.5``, ``5.0E-4``), as older outputs did.
    """
    def text(c: Column | str) -> Column:
        rounded = round_coordinate(c, places)
        if fixed:
            return rounded.cast(f"decimal(12,{places})").cast("string")
        return rounded.cast("double").cast("string")

    return F.concat_ws(", ", text(lat), text(lon))


def nan_to_null(c: Column | str) -> Column:
    """NaN → null, so it neither counts nor poisons a mean."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def pluck(array_col: str, field: str) -> Column:
    """Array of structs → array of one field, in the same order (null stays null)."""
    return F.col(f"{array_col}.{field}")


def explode_column(df: DataFrame, col: str, alias: str) -> DataFrame:
    """One row per element; null and empty arrays give no row."""
    return df.withColumn(alias, F.explode(F.col(col)))


def decode_key(c: Column | str) -> Column:
    """URL-decode an object key (``+`` is a space); keep the raw text if it fails."""
    c = _col(c)
    return F.coalesce(F.try_url_decode(c), c)


def landing_key(c: Column | str, prefix: str) -> Column:
    """``prefix`` + the last path segment of a key."""
    return F.concat(F.lit(prefix), F.substring_index(_col(c), "/", -1))

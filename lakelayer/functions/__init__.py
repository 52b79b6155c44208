"""Column expressions shared by the pipelines."""

from lakelayer.functions.scalars import (
    add_date_parts, days_between, decode_key, explode_column, from_epoch, landing_key,
    location_key, nan_to_null, parse_instant, parse_local_timestamp, pluck, round_coordinate,
    time_key,
)

__all__ = [
    "add_date_parts", "days_between", "decode_key", "explode_column", "from_epoch",
    "landing_key", "location_key", "nan_to_null", "parse_instant", "parse_local_timestamp",
    "pluck", "round_coordinate", "time_key",
]

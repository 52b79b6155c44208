"""Declared input schemas.

Streams and empty increments need an explicit schema, and declaring one keeps
a scan from inferring types differently from day to day.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# ---------------------------------------------------------------- activity
COMMIT = _struct(("author", _struct(("email", S), ("name", S))), ("distinct", B),
                 ("message", S), ("sha", S), ("url", S))
COMMENT = _struct(("id", L), ("body", S), ("created_at", S))
MEMBER = _struct(("id", L), ("login", S))
PULL_REQUEST = _struct(("id", L), ("number", L), ("title", S), ("state", S))

PAYLOAD = _struct(
    ("action", S), ("description", S), ("master_branch", S), ("pusher_type", S),
    ("ref", S), ("ref_type", S), ("push_id", L), ("size", L), ("distinct_size", L),
    ("head", S), ("before", S), ("comment", COMMENT), ("member", MEMBER),
    ("pull_request", PULL_REQUEST), ("commits", T.ArrayType(COMMIT, True)),
)

#: One archived event, as the hourly archive files hold it.
GH_EVENT = _struct(
    ("id", S), ("type", S),
    ("actor", _struct(("id", L), ("login", S), ("display_login", S), ("gravatar_id", S),
                      ("url", S), ("avatar_url", S))),
    ("repo", _struct(("id", L), ("name", S), ("url", S))),
    ("org", _struct(("id", L), ("login", S), ("gravatar_id", S), ("url", S), ("avatar_url", S))),
    ("payload", PAYLOAD), ("public", B), ("created_at", S), ("source_file", S),
)

# ---------------------------------------------------------------- shipping
SHIP_HEADER_DESCRIPTIVE = [
    ("carrier_code", S), ("vessel_name", S), ("vessel_country_code", S), ("port_of_unlading", S),
    ("foreign_port_of_lading", S), ("foreign_port_of_lading_qualifier", S),
    ("manifest_quantity", L), ("manifest_unit", S), ("weight", D), ("weight_unit", S),
    ("measurement", D), ("measurement_unit", S), ("record_status_indicator", S),
    ("place_of_receipt", S), ("port_of_destination", S), ("foreign_port_of_destination", S),
    ("foreign_port_of_destination_qualifier", S), ("conveyance_id", S),
    ("conveyance_id_qualifier", S), ("in_bond_entry_type", S), ("mode_of_transportation", S),
] + [(f"secondary_notify_party_{i}", S) for i in range(1, 11)]

SHIP_HEADER = _struct(("identifier", S), *SHIP_HEADER_DESCRIPTIVE,
                      ("estimated_arrival_date", S), ("actual_arrival_date", S),
                      ("identifier_year", I))

SHIP_HAZMAT = _struct(
    ("identifier", S), ("container_number", S), ("hazmat_sequence_number", I),
    ("hazmat_code", S), ("hazmat_class", S), ("hazmat_code_qualifier", S),
    ("hazmat_contact", S), ("hazmat_page_number", S), ("hazmat_flash_point_temperature", D),
    ("hazmat_flash_point_temperature_negative_ind", S),
    ("hazmat_flash_point_temperature_unit", S), ("hazmat_description", S),
    ("identifier_year", I),
)

SHIP_CARGO = _struct(
    ("identifier", S), ("container_number", S), ("description_sequence_number", I),
    ("piece_count", L), ("description_text", S), ("identifier_year", I),
)

# ---------------------------------------------------------------- environment
AIR_MEASURES = ["bc", "co", "no2", "o3", "pm10", "pm25", "so2"]

#: Silver air readings. Older silver files spell the measures with a space
#: ("pm25 ppm"); :func:`lakelayer.plans.air.normalize_measure_names` maps them.
AIR_SILVER = _struct(
    ("location", S), ("city", S), ("country", S), ("latitude", D), ("longitude", D),
    ("utc_year", I), ("utc_month", I), ("utc_day", I), ("utc_hour", I),
    *[(f"{m}_ppm", D) for m in AIR_MEASURES],
    ("source_file", S), ("landed_at", T.TimestampType()),
)

#: Air readings as files may store them: with either spelling, or a mix of both.
AIR_SILVER_STORED = T.StructType([*AIR_SILVER.fields, *[T.StructField(f"{m} ppm", D) for m in AIR_MEASURES]])

#: One record of the raw air feed: a single value of one measure.
AIR_RECORD = _struct(*[(f.name, f.dataType) for f in AIR_SILVER.fields[:9]], ("parameter", S), ("value", D))

WEATHER_RESPONSE = _struct(
    ("coord", _struct(("lon", D), ("lat", D))),
    ("weather", T.ArrayType(_struct(("id", L), ("main", S), ("description", S), ("icon", S)))),
    ("base", S),
    ("main", _struct(("temp", D), ("feels_like", D), ("temp_min", D), ("temp_max", D),
                     ("pressure", L), ("humidity", L), ("sea_level", L), ("grnd_level", L))),
    ("visibility", L),
    ("wind", _struct(("speed", D), ("deg", L), ("gust", D))),
    ("clouds", _struct(("all", L))),
    ("dt", L),
    ("sys", _struct(("type", L), ("id", L), ("country", S), ("sunrise", L), ("sunset", L))),
    ("timezone", L), ("id", L), ("name", S), ("cod", L),
    ("shard", I), ("run_at", T.TimestampType()),
)

#: Columns the weather gold job reads from silver.
WEATHER_SILVER = _struct(
    ("lon", D), ("lat", D), ("temp", D), ("feels_like", D), ("humidity", D),
    ("sea_level", D), ("grnd_level", D), ("wind_speed", D), ("wind_gust", D), ("datetime", L),
)

WEATHER_SITE = _struct(
    ("site_code", S), ("site_name", S), ("latitude", D), ("longitude", D), ("city", S),
    ("state", S), ("country", S), ("shard", I),
)

PLACE_CANDIDATE = _struct(
    ("city", S), ("rank", I), ("name", S), ("state", S), ("country", S), ("lat", D), ("lon", D),
)

OBJECT_NOTICE = _struct(("notice_id", S), ("received_at", T.TimestampType()), ("body", S))

DOCUMENT = _struct(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))

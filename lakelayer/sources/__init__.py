"""Readers and writers for the bronze, silver and gold layers."""

from lakelayer.sources.files import (
    PANDAS_NA_TOKENS, append_table, coordinates_by_position, land_snapshot, list_files,
    read_coordinates, read_csv, read_input, read_json, read_landed, read_modified_after,
    read_parquet, read_partitions, read_table, write_csv, write_jdbc, write_many,
    write_partitioned, write_table,
)

__all__ = [
    "PANDAS_NA_TOKENS", "append_table", "coordinates_by_position", "land_snapshot", "list_files",
    "read_coordinates", "read_csv", "read_input", "read_json", "read_landed",
    "read_modified_after", "read_parquet", "read_partitions", "read_table", "write_csv",
    "write_jdbc", "write_many", "write_partitioned", "write_table",
]

"""Reusable DataFrame operators."""

from lakelayer.operators.aggregates import (
    MARK_FLOOR, aggregate, approx_quantiles, build_dimension, count_by, dedupe_first,
    distinct_rows, high_water_mark, top_n_per_group,
)
from lakelayer.operators.columns import (
    cast_columns, derive, drop_columns, drop_index_column, extract_fields, fill_nulls,
    filter_in, filter_period, flatten, project, recase_columns, rename_columns, require,
)
from lakelayer.operators.language import WordProfiles, detect_language, train_word_profiles
from lakelayer.operators.ordering import head, head_sorted, sort_by, top_k
from lakelayer.operators.periods import period_averages
from lakelayer.operators.profiling import describe, exact_quantiles, profile

__all__ = [
    "MARK_FLOOR", "WordProfiles", "aggregate", "approx_quantiles", "build_dimension", "cast_columns", "count_by", "dedupe_first",
    "derive", "describe", "detect_language", "distinct_rows", "drop_columns", "exact_quantiles",
    "drop_index_column", "extract_fields", "fill_nulls", "filter_in", "filter_period",
    "flatten", "head", "head_sorted", "high_water_mark",
    "period_averages", "profile", "project", "recase_columns",
    "rename_columns", "require", "sort_by", "top_k", "top_n_per_group",
    "train_word_profiles",
]

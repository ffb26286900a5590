"""Column functions shared by every layer.

All of them are compositions of ``pyspark.sql.functions``; none is a Python
UDF, so they stay inside whole-stage code generation.
"""

from reviewhouse.functions.columns import (
    REVIEW_TIME_FORMAT,
    count_pieces,
    damp_by_volume,
    is_valid_review_time,
    non_empty,
    normalize_code,
    normalize_label,
    null_safe_sum,
    parse_bare_date,
    parse_review_time,
    require_review_time,
    safe_ratio,
    selected_threshold,
    split_list,
    split_trimmed,
    strip_spaces,
)

__all__ = [
    "REVIEW_TIME_FORMAT",
    "count_pieces",
    "damp_by_volume",
    "is_valid_review_time",
    "non_empty",
    "normalize_code",
    "normalize_label",
    "null_safe_sum",
    "parse_bare_date",
    "parse_review_time",
    "require_review_time",
    "safe_ratio",
    "selected_threshold",
    "split_list",
    "split_trimmed",
    "strip_spaces",
]

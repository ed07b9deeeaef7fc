"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from tidemark.functions.columns import (
    duration_seconds,
    file_month,
    hour_start,
    month_text,
    normalized_status,
    ntz_literal,
    null_safe_join_condition,
    parse_instant,
    parse_utc_instant,
    suffix_author,
    utc_wall_time,
    wall_micros,
)

__all__ = [
    "duration_seconds",
    "file_month",
    "hour_start",
    "month_text",
    "normalized_status",
    "ntz_literal",
    "null_safe_join_condition",
    "parse_instant",
    "parse_utc_instant",
    "suffix_author",
    "utc_wall_time",
    "wall_micros",
]

"""Column expressions shared by the jobs. All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from adpulse.functions.text import (
    decode_utf8,
    is_blank,
    not_blank,
    split_fields,
    strict_double,
    strict_int,
    strict_long,
    text_or_null_word,
    json_int,
    json_long,
)
from adpulse.functions.time import floor_div, format_local_millis, local_day_of_millis, local_day_of_seconds

__all__ = [
    "decode_utf8", "is_blank", "not_blank", "split_fields", "strict_double", "strict_int",
    "strict_long", "text_or_null_word", "json_int", "json_long", "floor_div",
    "format_local_millis", "local_day_of_millis", "local_day_of_seconds",
]

"""Column expressions shared by the jobs; all are built-in Spark functions."""

from reelhouse.functions.columns import (
    calendar_day,
    date_parts,
    empty_to_null,
    platform_of,
    plain_decimal,
    prefixed,
    strip_line_end,
)

__all__ = [
    "calendar_day",
    "date_parts",
    "empty_to_null",
    "platform_of",
    "plain_decimal",
    "prefixed",
    "strip_line_end",
]

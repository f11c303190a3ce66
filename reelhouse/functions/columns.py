"""Parsing and labelling expressions.

Everything here is a composition of built-in functions, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.model import PLATFORMS

# A date must be written as four, two and two digits separated by hyphens. There is no year 0.
DATE_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A plain decimal: optional sign, digits, optional point with more digits.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_day(text: Column | str) -> Column:
    """The real calendar day written as yyyy-MM-dd, else NULL.

    Impossible days (2005-02-30), other layouts (06/01/2004, 20050607) and empty
    text all give NULL instead of failing the job. A cast reads such a text many times faster
    than a parser for a date pattern.
    """
    text = _col(text)
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def date_parts(day: Column | str) -> list[Column]:
    """day, month and year of a date as integers."""
    day = _col(day)
    return [
        F.dayofmonth(day).cast("int").alias("day"),
        F.month(day).cast("int").alias("month"),
        F.year(day).cast("int").alias("year"),
    ]


def plain_decimal(text: Column | str) -> Column:
    """The text as a double when it is a plain decimal number, else NULL.

    Words such as 'x', 'five' or 'NaN' give NULL; out-of-range stars such as 0,
    6 or 4.5 are kept, since range checks belong to validation.
    """
    text = _col(text)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def empty_to_null(text: Column | str) -> Column:
    """NULL for an empty string, the text otherwise."""
    return F.nullif(_col(text), F.lit(""))


def strip_line_end(line: Column | str) -> Column:
    """Drop one trailing carriage return, which belongs to a CRLF line ending."""
    line = _col(line)
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def prefixed(prefix: str, key: Column | str) -> Column:
    """A client key made unique across platforms; NULL stays NULL."""
    return F.concat(F.lit(prefix), _col(key).cast("string"))


def platform_of(client_id: Column | str) -> Column:
    """Platform label of a rating, read from its client-id prefix."""
    client_id = _col(client_id)
    expr = None
    for platform in PLATFORMS:
        cond = client_id.startswith(platform.client_prefix)
        expr = F.when(cond, F.lit(platform.name)) if expr is None else expr.when(cond, F.lit(platform.name))
    return expr

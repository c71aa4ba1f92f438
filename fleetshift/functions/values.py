"""Value rules for casting exported text and numbers to planned types.

Each rule returns the cast value, NULL when the value fails.  A NULL input is
never a failure; callers flag a failure as ``input IS NOT NULL AND cast IS NULL``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_RANGES = {
    "smallint": (-32768, 32767),
    "int": (-2147483648, 2147483647),
    "bigint": (-9223372036854775808, 9223372036854775807),
}

DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def valid_date(c: Column) -> Column:
    """Date from text of the form YYYY-MM-DD that names a real calendar date."""
    return F.when(c.rlike(DATE_FORM), c.try_cast("date"))


def valid_integer(c: Column, source: T.DataType, target: str) -> Column:
    """Integer of the target width; out-of-range numbers and non-numeric text fail."""
    lo, hi = INT_RANGES[target]
    if isinstance(source, T.StringType):
        num = F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("decimal(38,0)"))
    else:
        num = c
    return F.when(num.between(lo, hi), num.cast(target))


def decimal_precision(spark_type: str) -> tuple[int, int] | None:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", spark_type)
    return (int(m.group(1)), int(m.group(2))) if m else None


def valid_decimal(c: Column, source: T.DataType, precision: int, scale: int) -> Column:
    """Decimal(p,s) from text with at most p-s integer and s fraction digits."""
    target = f"decimal({precision},{scale})"
    if isinstance(source, T.StringType):
        whole = max(precision - scale, 1)
        frac = rf"(\.[0-9]{{1,{scale}}})?" if scale > 0 else ""
        return F.when(c.rlike(rf"^-?[0-9]{{1,{whole}}}{frac}\z"), c.try_cast(target))
    return c.try_cast(target)


def fits_decimal(c: Column, precision: Column, scale: Column) -> Column:
    """Whether ``valid_decimal`` takes a text, for a precision and scale that differ from row to row."""
    number = F.ltrim(c, F.lit("-"))
    whole = F.substring_index(number, ".", 1)
    digits = F.char_length(whole)
    return (c.rlike(r"^-?[0-9]+(\.[0-9]+)?\z") & (digits <= F.greatest(precision - scale, F.lit(1)))
            & (F.char_length(number) - digits - 1 <= scale) & ((precision > scale) | (whole == "0")))


def valid_timestamp(c: Column, source: T.DataType) -> Column:
    if isinstance(source, (T.TimestampNTZType, T.TimestampType)):
        return c.cast("timestamp_ntz")
    return F.when(c.rlike(TIMESTAMP_FORM), c.try_cast("timestamp_ntz"))


def too_long(c: Column, limit: int) -> Column:
    """True when a text value has more than ``limit`` characters (code points)."""
    return F.char_length(c) > limit

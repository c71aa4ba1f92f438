"""Text rules: enum and set members, SQL literals and key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One single-quoted member of an enum or set type; a doubled quote inside a
# member stands for one quote, and commas, spaces and ')' do not end it.
MEMBER_PATTERN = r"'((?:[^']|'')*)'"

# Partition functions the target can express, and what each becomes.
# to_days becomes the day of the month, as the target's EXTRACT(day) gives.
EXPRESSION_REWRITES = (
    ("unix_timestamp", "EXTRACT(epoch FROM $1)"),
    ("year", "EXTRACT(year FROM $1)"),
    ("to_days", "EXTRACT(day FROM $1)"),
)


# A partition expression on one column: a bare or backticked name, or a function of a backticked one.
KEY_FORM = r"(?:([A-Za-z_]+)\(`([^`]*)`\)|`([^`]*)`|([^`()\s%+*/-]+))"


def members(column_type: Column) -> Column:
    """Array of the members of an ``enum(...)`` or ``set(...)`` type, quotes undone."""
    raw = F.regexp_extract_all(column_type, F.lit(MEMBER_PATTERN), 1)
    return F.transform(raw, lambda m: F.replace(m, F.lit("''"), F.lit("'")))


def strip_backticks(c: Column) -> Column:
    """Remove leading and trailing backticks, as ``trim('`' FROM x)`` does."""
    return F.btrim(c, F.lit("`"))


def translate_expression(key: Column) -> Column:
    """Rewrite ``unix_timestamp``, ``year`` or ``to_days`` of one backticked name.

    The function name matches in any letter case; any other text, and NULL,
    passes unchanged.
    """
    out = key
    for fn, target in EXPRESSION_REWRITES:
        out = F.regexp_replace(out, F.lit(r"(?i)^" + fn + r"\(`([^`]*)`\)\z"), F.lit(target))
    return out


def key_function(key: Column) -> Column:
    """Lower-case function name of a partition expression, or 'column' for a bare name.

    The expression must already be stripped of outer backticks, so a bare
    column name has no backtick left; anything else gives NULL.
    """
    fn = F.lower(F.regexp_extract(key, r"^([A-Za-z_]+)\(`[^`]*`\)\z", 1))
    return (F.when(key.rlike(r"^[^`()]+\z"), F.lit("column"))
            .when(fn != "", fn))


def key_column(key: Column) -> Column:
    """Column named by a partition expression (bare, or the argument of a function)."""
    arg = F.regexp_extract(key, r"^[A-Za-z_]+\(`([^`]*)`\)\z", 1)
    return F.when(key.rlike(r"^[^`()]+\z"), key).when(arg != "", arg)


def quote_literal(c: Column) -> Column:
    """SQL string literal: quotes doubled; backslashes doubled behind an E prefix."""
    has_backslash = c.contains("\\")
    body = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''"))
    plain = F.replace(c, F.lit("'"), F.lit("''"))
    return F.when(has_backslash, F.concat(F.lit("E'"), body, F.lit("'"))) \
        .otherwise(F.concat(F.lit("'"), plain, F.lit("'")))


def quote_default(default: Column) -> Column:
    """Column default as the target needs it.

    NULL, ``CURRENT_TIMESTAMP`` and optionally negative integers stay as they
    are; every other default becomes a quoted literal.
    """
    keep = default.isNull() | (default == "CURRENT_TIMESTAMP") | default.rlike(r"^-?[0-9]+\z")
    return F.when(keep, default).otherwise(quote_literal(default))

"""Identifier rules: system schemas, name cutting and identifier quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# MySQL's own schemas; they are never migrated (matched exactly, case-sensitively).
SYSTEM_SCHEMAS = ("information_schema", "mysql", "performance_schema", "sys")

# PostgreSQL's maximum identifier length; longer generated names are cut.
MAX_NAME = 64

# PostgreSQL keywords that are reserved, including those that may only be a
# function or type name; an identifier spelled like one of these must be
# double-quoted.
RESERVED_WORDS = (
    "all", "analyse", "analyze", "and", "any", "array", "as", "asc", "asymmetric",
    "authorization", "binary", "both", "case", "cast", "check", "collate", "collation",
    "column", "concurrently", "constraint", "create", "cross", "current_catalog",
    "current_date", "current_role", "current_schema", "current_time",
    "current_timestamp", "current_user", "default", "deferrable", "desc", "distinct",
    "do", "else", "end", "except", "false", "fetch", "for", "foreign", "freeze", "from",
    "full", "grant", "group", "having", "ilike", "in", "initially", "inner", "intersect",
    "into", "is", "isnull", "join", "lateral", "leading", "left", "like", "limit",
    "localtime", "localtimestamp", "natural", "not", "notnull", "null", "offset", "on",
    "only", "or", "order", "outer", "overlaps", "placing", "primary", "references",
    "returning", "right", "select", "session_user", "similar", "some", "symmetric",
    "system_user", "table", "tablesample", "then", "to", "trailing", "true", "union",
    "unique", "user", "using", "variadic", "verbose", "when", "where", "window", "with",
)


def user_schema(column: str | Column) -> Column:
    """True for schemas that are not MySQL system schemas (NULL stays NULL)."""
    c = F.col(column) if isinstance(column, str) else column
    return ~c.isin(*SYSTEM_SCHEMAS)


def cut(c: Column, n: int = MAX_NAME) -> Column:
    """First ``n`` characters, as a cast to ``varchar(n)`` truncates."""
    return F.substring(c, 1, n)


def quote_ident(c: Column) -> Column:
    """Quote an identifier unless it is plain lower case and not reserved."""
    plain = c.rlike(r"^[a-z_][a-z0-9_]*\z") & ~F.lower(c).isin(*RESERVED_WORDS)
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(plain, c).otherwise(quoted)


def quote_name(name: str) -> str:
    """Backtick-quote a column name for Spark SQL text."""
    return "`" + name.replace("`", "``") + "`"

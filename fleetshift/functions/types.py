"""Type mapping from MySQL source types to target and Spark types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source type names and their target database type; matching is exact.
SMALLINT_TYPES = ("tinyint", "tinyint unsigned", "smallint", "year")
INTEGER_TYPES = ("smallint unsigned", "mediumint", "mediumint unsigned", "int")
BIGINT_TYPES = ("int unsigned", "bigint", "unsigned")
DECIMAL_TYPES = ("decimal", "dec")
DOUBLE_TYPES = ("float", "double", "double precision")
NUMERIC_TYPES = ("bigint unsigned", "numeric", "fixed")
TEXT_TYPES = ("tinytext", "text", "mediumtext", "longtext", "enum", "set")
TIMESTAMP_TYPES = ("datetime", "timestamp")
BINARY_TYPES = ("binary", "varbinary", "tinyblob", "blob", "mediumblob", "longblob")
BOOLEAN_TYPES = ("boolean", "bool")
GEOMETRY_TYPES = ("geometry", "multipolygon")


def _num(c: Column) -> Column:
    """Number as text, NULL printed as nothing."""
    return F.coalesce(c.cast("string"), F.lit(""))


def target_type(type_name: Column, length: Column, precision: Column, scale: Column,
                geometry_type: str | None = None) -> Column:
    """Target (PostgreSQL) type of a source column.

    ``geometry_type`` names the target's geometry type when one is installed;
    without it geometry columns become text.
    """
    t = type_name
    expr = (
        F.when(t.isin(*SMALLINT_TYPES), F.lit("smallint"))
        .when(t.isin(*INTEGER_TYPES), F.lit("integer"))
        .when(t.isin(*BIGINT_TYPES), F.lit("bigint"))
        .when(t.isin(*DECIMAL_TYPES),
              F.concat(F.lit("decimal("), _num(precision), F.lit(","), _num(scale), F.lit(")")))
        .when(t.isin(*DOUBLE_TYPES), F.lit("double precision"))
        .when(t.isin(*NUMERIC_TYPES), F.lit("numeric"))
        .when(t == "real", F.lit("real"))
        .when(t.isin(*TEXT_TYPES), F.lit("text"))
        .when(t == "char", F.concat(F.lit("char("), _num(length), F.lit(")")))
        .when(t == "varchar", F.concat(F.lit("varchar("), _num(length), F.lit(")")))
        .when(t.isin(*TIMESTAMP_TYPES), F.lit("timestamp without time zone"))
        .when(t == "time", F.lit("time without time zone"))
        .when(t == "date", F.lit("date"))
        .when(t.isin(*BINARY_TYPES), F.lit("bytea"))
        .when(t == "bit", F.lit("bit varying"))
        .when(t.isin(*BOOLEAN_TYPES), F.lit("boolean"))
    )
    if geometry_type is not None:
        expr = expr.when(t.isin(*GEOMETRY_TYPES), F.lit(geometry_type))
    return expr.otherwise(F.lit("text"))


def spark_type(data_type: Column, column_type: Column, precision: Column,
               scale: Column) -> Column:
    """Name of the Spark type a source column is cast to.

    Unsigned integers widen to the next type that holds their whole range.
    Decimals wider than Spark's 38 digits are kept as text.
    """
    t = data_type
    unsigned = F.coalesce(column_type.contains("unsigned"), F.lit(False))
    # Where the catalog lacks precision or scale, take both from the full type
    # text, and otherwise MySQL's defaults for a bare DECIMAL: (10,0).
    known = precision.isNotNull() & scale.isNotNull()
    typed_p = F.regexp_extract(column_type, r"^\w+\((\d+)", 1)
    typed_s = F.regexp_extract(column_type, r"^\w+\(\d+,(\d+)\)", 1)
    p = F.coalesce(F.when(known, precision), F.when(typed_p != "", typed_p.cast("bigint")), F.lit(10))
    sc = F.coalesce(F.when(known, scale), F.when(typed_s != "", typed_s.cast("bigint")), F.lit(0))
    dec = F.concat(F.lit("decimal("), p.cast("string"), F.lit(","), sc.cast("string"), F.lit(")"))
    return (
        F.when(t.isin("tinyint", "year"), F.lit("smallint"))
        .when(t == "smallint", F.when(unsigned, F.lit("int")).otherwise(F.lit("smallint")))
        .when(t == "mediumint", F.lit("int"))
        .when(t == "int", F.when(unsigned, F.lit("bigint")).otherwise(F.lit("int")))
        .when(t == "bigint",
              F.when(unsigned, F.lit("decimal(20,0)")).otherwise(F.lit("bigint")))
        .when(t.isin(*DECIMAL_TYPES),
              F.when(p > 38, F.lit("string")).otherwise(dec))
        .when(t.isin("float", "double"), F.lit("double"))
        .when(t == "real", F.lit("float"))
        .when(t == "date", F.lit("date"))
        .when(t.isin(*TIMESTAMP_TYPES), F.lit("timestamp_ntz"))
        .when(t == "time", F.lit("interval hour to second"))
        .when(t.isin(*BINARY_TYPES), F.lit("binary"))
        .when(t.isin(*BOOLEAN_TYPES), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )

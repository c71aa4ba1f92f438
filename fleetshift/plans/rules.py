"""Per-server rules of one user table, taken from the catalog.

Each rule table has one row per server (or per server and rule) and is small:
its size grows with the number of servers, never with the user rows.  Row jobs
join them to the rows with a size-checked broadcast.

``TableSpec`` is the one thing collected to the Spark driver: the distinct
column definitions of the table being copied (one entry per column), which
decide the cast expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import user_schema
from ..functions.text import key_column, key_function, members, strip_backticks
from ..functions.types import spark_type
from ..operators import catalog as C
from ..sources.catalog import Catalog


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    position: int
    data_type: str
    spark_type: str
    max_length: int | None     # characters allowed for char and varchar columns


@dataclass(frozen=True)
class TableSpec:
    schema: str
    table: str
    columns: tuple[ColumnSpec, ...]

    def names(self) -> list[str]:
        return [c.name for c in self.columns]


def table_spec(cat: Catalog, schema: str, table: str) -> TableSpec:
    """Column definitions of ``schema.table``, merged over all servers.

    Servers normally share a definition; where they differ, the most common
    definition of each column is used and the differences show in the
    schema-drift report.
    """
    c = cat.columns.filter((F.col("table_schema") == schema) & (F.col("table_name") == table))
    rows = (c.select("column_name", "ordinal_position", "data_type",
                     spark_type(F.col("data_type"), F.col("column_type"), F.col("numeric_precision"),
                                F.col("numeric_scale")).alias("spark_type"),
                     F.when(F.col("data_type").isin("char", "varchar"),
                            F.col("character_maximum_length")).alias("max_length"))
            .groupBy("column_name", "ordinal_position", "data_type", "spark_type", "max_length")
            .count().collect())
    best: dict[str, tuple] = {}
    for r in rows:
        key = r["column_name"].lower()
        if key not in best or r["count"] > best[key][-1]:
            best[key] = (r["column_name"], r["ordinal_position"], r["data_type"], r["spark_type"],
                         r["max_length"], r["count"])
    cols = sorted((ColumnSpec(n, p, d, s, m) for n, p, d, s, m, _ in best.values()),
                  key=lambda x: x.position)
    return TableSpec(schema, table, tuple(cols))


def _table_filter(schema: str, table: str, schema_col: str = "schema",
                  table_col: str = "table_name"):
    return (F.col(schema_col) == schema) & (F.col(table_col) == table)


def not_null_columns(cat: Catalog, schema: str, table: str) -> DataFrame:
    """(server, column_name) of every NOT NULL column of the table."""
    c = cat.columns.filter(_table_filter(schema, table, "table_schema")
                           & (F.col("is_nullable") == "NO"))
    return c.select("server", "column_name").distinct()


def check_rules(cat: Catalog, schema: str, table: str) -> DataFrame:
    """(server, constraint_name, clause) of declared checks of the table."""
    k = cat.constraints.filter(_table_filter(schema, table, "constraint_schema")
                               & (F.col("constraint_type") == "CHECK"))
    return k.select("server", "constraint_name", F.col("check_clause").alias("clause")).distinct()


def member_rules(cat: Catalog, schema: str, table: str, column: str) -> DataFrame:
    """(server, members) of an enum or set column, read from its column type."""
    c = cat.columns.filter(_table_filter(schema, table, "table_schema")
                           & (F.lower("column_name") == column.lower())
                           & F.col("data_type").isin("enum", "set"))
    return c.select("server", members(F.col("column_type")).alias("members"))


def key_rules(cat: Catalog, schema: str, table: str) -> DataFrame:
    """(server, constraint_name, is_primary, columns) of primary and unique keys."""
    k = C.keys(cat).filter(_table_filter(schema, table))
    return (k.groupBy("server", "constraint_name", "is_primary")
            .agg(F.array_sort(F.collect_list(F.struct("position", "column_name"))).alias("cols"))
            .select("server", "constraint_name", "is_primary",
                    F.transform("cols", lambda x: F.lower(x["column_name"])).alias("columns")))


def foreign_key_rules(cat: Catalog, schema: str, table: str) -> DataFrame:
    """(server, constraint_name, remote_schema, remote_table, columns, remote_columns)."""
    k = C.foreign_keys(cat).filter(_table_filter(schema, table))
    return (k.groupBy("server", "constraint_name", "remote_schema", "remote_table")
            .agg(F.array_sort(F.collect_list(F.struct("position", "column_name", "remote_column")))
                 .alias("cols"))
            .select("server", "constraint_name", "remote_schema", "remote_table",
                    F.transform("cols", lambda x: F.lower(x["column_name"])).alias("columns"),
                    F.transform("cols", lambda x: F.lower(x["remote_column"])).alias("remote_columns")))


def identity_start(cat: Catalog, schema: str, table: str) -> DataFrame:
    """(server, start): the next auto-increment value + 1, where the source numbers rows."""
    t = cat.tables.filter(_table_filter(schema, table, "table_schema")
                          & (F.col("table_type") == "BASE TABLE"))
    return t.groupBy("server").agg(F.max(F.col("auto_increment") + 1).alias("start"))


SUPPORTED_METHODS = ("LIST", "RANGE", "HASH")


def _bound(desc):
    """Numeric form of a RANGE bound or LIST value; quoted dates become day numbers."""
    unq = F.regexp_extract(desc, r"^'([0-9]{4}-[0-9]{2}-[0-9]{2})'\z", 1)
    return F.when(desc.isin("MINVALUE", "MAXVALUE"), F.lit(None).cast("bigint")) \
        .when(unq != "", F.unix_date(unq.try_cast("date")).cast("bigint")) \
        .otherwise(F.trim(desc).try_cast("bigint"))


def unknown_bound(desc):
    """Whether a RANGE bound or LIST value is neither a number nor a date, NULL nor open."""
    return desc.isNotNull() & ~F.upper(F.trim(desc)).isin("MINVALUE", "MAXVALUE", "NULL") & _bound(desc).isNull()


def partition_scheme(parts: DataFrame, subs: DataFrame | None) -> DataFrame:
    """One row per (server, schema, table_name) with its whole partition scheme.

    ``parts`` has the shape of the partitions table (values as text arrays);
    ``subs`` that of the subpartitions table.  The scheme is a struct with
    the method, the key function and column, and the partitions in position
    order, each with numeric bounds, list values and subpartition names.
    """
    p = parts.select(
        "server", "schema", "table_name", "partition_name", "type", "key", "is_default",
        F.when(F.col("type") == "RANGE", _bound(F.get("values", F.lit(0)))).alias("lo"),
        F.when(F.col("type") == "RANGE", _bound(F.get("values", F.lit(1)))).alias("hi"),
        F.when(F.col("type") == "LIST", F.transform("values", _bound)).alias("vals"),
        F.when(F.col("type") == "HASH", F.get("values", F.lit(0)).try_cast("int"))
        .when(F.col("type") == "RANGE", F.lit(0)).alias("ord"))
    if subs is not None:
        s = (subs.groupBy("server", "schema", "table_name", "partition_name")
             .agg(F.array_sort(F.collect_list(F.struct(F.col("values")[0].try_cast("int").alias("r"),
                                                       F.col("subpartition_name").alias("n"))))
                  .alias("subs"),
                  F.first(strip_backticks(F.col("key"))).alias("sub_key")))
        p = p.join(s, ["server", "schema", "table_name", "partition_name"], "left")
    else:
        p = p.withColumn("subs", F.lit(None).cast("array<struct<r:int,n:string>>")) \
             .withColumn("sub_key", F.lit(None).cast("string"))
    part = F.struct(F.col("partition_name").alias("name"), "is_default", "lo", "hi", "vals",
                    F.transform("subs", lambda x: x["n"]).alias("subs"))
    grouped = p.groupBy("server", "schema", "table_name").agg(
        F.first("type").alias("method"), F.first("key").alias("key"),
        F.first("sub_key", ignorenulls=True).alias("sub_key"),
        F.array_sort(F.collect_list(F.struct(F.coalesce("ord", F.lit(0)).alias("o"),
                                             F.col("lo").alias("l"), part.alias("p"))))
        .alias("ordered"))
    return grouped.select(
        "server", "schema", "table_name",
        F.struct("method",
                 key_function(F.col("key")).alias("fn"), F.lower(key_column(F.col("key"))).alias("col"),
                 key_function(F.col("sub_key")).alias("sub_fn"),
                 F.lower(key_column(F.col("sub_key"))).alias("sub_col"),
                 F.transform("ordered", lambda x: x["p"]).alias("parts")).alias("scheme"))


def server_schemes(cat: Catalog, schema: str, table: str) -> DataFrame:
    """(server, scheme) of the table on every server with a supported partition method."""
    parts = C.partitions(cat).filter(_table_filter(schema, table))
    subs = C.subpartitions(cat).filter(_table_filter(schema, table))
    return partition_scheme(parts, subs).select("server", "scheme")


def unsupported_partitioning(cat: Catalog) -> DataFrame:
    """Partitioned tables whose method the target cannot take; they are copied unpartitioned."""
    p = cat.partitions.filter(F.col("partition_name").isNotNull()
                              & user_schema("table_schema"))
    bad = ~F.col("partition_method").isin(*SUPPORTED_METHODS) | F.col("partition_method").isNull() \
        | (F.col("subpartition_method").isNotNull() & (F.col("subpartition_method") != "HASH"))
    flagged = p.groupBy("server", "table_schema", "table_name").agg(
        F.max(F.coalesce(bad, F.lit(False))).alias("bad"),
        F.first("partition_method", ignorenulls=True).alias("partition_method"),
        F.countDistinct("partition_name").alias("partitions"))
    return (flagged.filter("bad")
            .select("server", F.col("table_schema").alias("schema"), "table_name",
                    "partition_method", "partitions"))

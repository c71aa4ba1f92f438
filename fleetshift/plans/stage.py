"""Build and edit the migration plan of every server.

The translators work on whole catalog tables as column expressions, so one
job plans the whole fleet.  ``stage_plan`` writes the plan's tables, each
partitioned by server; a new plan of a server replaces the previous one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.names import user_schema
from ..functions.text import quote_default, strip_backticks, translate_expression
from ..functions.types import spark_type, target_type
from ..operators import catalog as C
from ..sources.catalog import Catalog

PLAN_KEY = ["server", "schema", "table_name", "column_name"]


def _user_columns(cat: Catalog) -> DataFrame:
    return cat.columns.filter(user_schema("table_schema")).withColumnRenamed("table_schema", "schema")


def _target_type(geometry_type: str | None = None) -> Column:
    return target_type(F.col("data_type"), F.col("character_maximum_length"),
                       F.col("numeric_precision"), F.col("numeric_scale"), geometry_type)


def _spark_type() -> Column:
    return spark_type(F.col("data_type"), F.col("column_type"), F.col("numeric_precision"),
                      F.col("numeric_scale"))


def translate_types(cat: Catalog, geometry_type: str | None = None) -> DataFrame:
    """Target database type of every source column of tables and views."""
    return _user_columns(cat).select(*PLAN_KEY, F.col("data_type").alias("type_name"),
                                     _target_type(geometry_type).alias("target_type"))


def plan_spark_types(cat: Catalog) -> DataFrame:
    """Spark type each source column is cast to; unsigned integers widen."""
    return _user_columns(cat).select(*PLAN_KEY, "data_type", "column_type",
                                     _spark_type().alias("spark_type"))


def translate_expressions(cat: Catalog) -> DataFrame:
    """Partition and subpartition key expressions, with their target translation."""
    p = (cat.partitions.filter(user_schema("table_schema") & F.col("partition_name").isNotNull())
         .withColumnRenamed("table_schema", "schema"))
    part = p.select("server", "schema", "table_name", F.lit("partition").alias("level"),
                    strip_backticks(F.col("partition_expression")).alias("key"))
    sub = (p.filter(F.col("subpartition_expression").isNotNull())
           .select("server", "schema", "table_name", F.lit("subpartition").alias("level"),
                   strip_backticks(F.col("subpartition_expression")).alias("key")))
    return (part.unionByName(sub).distinct()
            .withColumn("translated", translate_expression(F.col("key"))))


def identity_plan(cat: Catalog) -> DataFrame:
    """Primary key columns that become identity columns, with their start values.

    A column qualifies when its table is a base table with a sequence (an
    auto-increment value); a composite key gives one row per column.
    """
    t = C.tables(cat)
    cols = C.columns(cat).select("server", "schema", "table_name", "column_name")
    pk = (C.keys(cat).filter("is_primary")
          .select("server", "schema", "table_name", "column_name").distinct())
    seq = C.sequences(cat).select("server", "schema", "sequence_name", "last_value")
    return (t.join(cols, ["server", "schema", "table_name"])
            .join(pk, ["server", "schema", "table_name", "column_name"])
            .withColumn("sequence_name", F.concat(F.col("table_name"), F.lit("_seq")))
            .join(seq, ["server", "schema", "sequence_name"])
            .select("server", "schema", "table_name", "column_name", "sequence_name",
                    (F.col("last_value") + 1).alias("start")))


def exclude_columns(plan: DataFrame, predicate: Column) -> DataFrame:
    """Remove the plan rows for which ``predicate`` is true; NULL keeps the row."""
    return plan.filter(~F.coalesce(predicate, F.lit(False)))


def exclude_binary_columns(cat: Catalog) -> DataFrame:
    """The translated columns without those whose target type is bytea."""
    plan = translate_types(cat)
    return exclude_columns(plan, F.col("target_type") == "bytea").select(*PLAN_KEY, "target_type")


def quote_defaults(cat: Catalog) -> DataFrame:
    """Column defaults as target literals (integers and CURRENT_TIMESTAMP kept bare)."""
    return _user_columns(cat).select(*PLAN_KEY,
                                     quote_default(F.col("column_default")).alias("default_value"))


def set_migrate_flag(objects: DataFrame, kind: str, predicate: Column, value: bool) -> DataFrame:
    """Edit: set ``migrate`` to ``value`` on objects of ``kind`` where ``predicate`` holds."""
    hit = (F.col("kind") == kind) & F.coalesce(predicate, F.lit(False))
    return objects.withColumn("migrate", F.when(hit, F.lit(value)).otherwise(F.col("migrate")))


def set_migrate(cat: Catalog, migrate_views: bool = False) -> DataFrame:
    """Objects to migrate: all tables, and views only when ``migrate_views``."""
    t = C.tables(cat).select("server", "schema", F.col("table_name").alias("object_name"),
                             F.lit("table").alias("kind"), F.lit(True).alias("migrate"))
    v = C.views(cat).select("server", "schema", F.col("view_name").alias("object_name"),
                            F.lit("view").alias("kind"), F.lit(migrate_views).alias("migrate"))
    return t.unionByName(v)


# The RANGE scheme given to unpartitioned hr.staff tables: name, bounds and
# whether the partition is the default.  Date bounds carry their own quotes.
STAFF_RANGE_SCHEME = (
    ("staff_2000", ["MINVALUE", "'2000-01-01'"], False),
    ("staff_2010", ["'2000-01-01'", "'2010-01-01'"], False),
    ("staff_2020", ["'2010-01-01'", "'2020-01-01'"], False),
    ("staff_default", [], True),
)


def range_partitions(servers: DataFrame, schema: str = "hr", table: str = "staff", key: str = "hired",
                     scheme=STAFF_RANGE_SCHEME) -> DataFrame:
    """Plan rows that give ``schema.table`` the RANGE scheme on each of ``servers``."""
    rows = F.array(*[F.struct(F.lit(n).alias("partition_name"),
                              F.array(*[F.lit(v) for v in vals]).cast("array<string>").alias("values"),
                              F.lit(d).alias("is_default")) for n, vals, d in scheme])
    return (servers.select("server", F.explode(rows).alias("p"))
            .select("server", F.lit(schema).alias("schema"), F.lit(table).alias("table_name"),
                    "p.partition_name", F.lit("RANGE").alias("type"), F.lit(key).alias("key"),
                    "p.is_default", "p.values", F.lit(True).alias("migrate")))


def add_partitions(cat: Catalog, schema: str = "hr", table: str = "staff", key: str = "hired",
                   scheme=STAFF_RANGE_SCHEME) -> DataFrame:
    """Give ``schema.table`` a RANGE scheme on every server where it is unpartitioned.

    Servers whose table already has named partitions keep their own rows of
    the partitions table.  The new rows are generated per server with an
    ``explode`` of literal structs, so no join with the scheme is needed.
    """
    p = cat.partitions.filter((F.col("table_schema") == schema) & (F.col("table_name") == table))
    named = p.filter(F.col("partition_name").isNotNull()).select("server").distinct()
    servers = (cat.tables.filter((F.col("table_schema") == schema) & (F.col("table_name") == table)
                                 & (F.col("table_type") == "BASE TABLE"))
               .select("server").distinct()
               .join(named, "server", "left_anti"))
    added = range_partitions(servers, schema, table, key, scheme).drop("migrate")
    existing = C.partitions(cat).filter((F.col("schema") == schema) & (F.col("table_name") == table))
    return added.unionByName(existing.select(*added.columns))


def plan_columns(cat: Catalog, geometry_type: str | None = None) -> DataFrame:
    """The plan's columns: catalog columns with both translations and a migrate flag."""
    c = _user_columns(cat)
    return c.select(
        *PLAN_KEY, F.col("ordinal_position").alias("position"),
        F.col("data_type").alias("type_name"), "column_type",
        _target_type(geometry_type).alias("target_type"), _spark_type().alias("spark_type"),
        (F.col("is_nullable") == "YES").alias("nullable"),
        F.col("column_default").alias("default_value"), F.lit(True).alias("migrate"))


def stored_columns(cat: Catalog) -> DataFrame:
    """The plan's columns with their place in an exported row, from 0, and the row's number of fields.

    ``numbered`` marks auto-increment columns, whose missing values are filled.
    """
    places = _user_columns(cat).select(
        *PLAN_KEY, F.coalesce(F.lower("extra").contains("auto_increment"), F.lit(False)).alias("numbered"),
        (F.row_number().over(Window.partitionBy(*PLAN_KEY[:3]).orderBy("ordinal_position", "column_name")) - 1)
        .alias("field"),
        F.count(F.lit(1)).over(Window.partitionBy(*PLAN_KEY[:3])).cast("int").alias("fields"))
    return plan_columns(cat).join(places, PLAN_KEY)


def source_checks(cat: Catalog) -> DataFrame:
    """Declared check constraints with the clause as the source states it."""
    k = cat.constraints.filter(user_schema("constraint_schema") & (F.col("constraint_type") == "CHECK")
                               & F.col("check_clause").isNotNull())
    return k.select("server", F.col("constraint_schema").alias("schema"), "table_name", "constraint_name",
                    F.col("check_clause").alias("clause")).distinct()


def plan_tables(cat: Catalog) -> dict[str, DataFrame]:
    """Every table of the plan, each with a migrate flag."""
    flag = F.lit(True).alias("migrate")
    table = PLAN_KEY[:3]
    raw = (cat.partitions.withColumnRenamed("table_schema", "schema").where(F.col("partition_name").isNotNull())
           .groupBy(*table).agg(F.first("partition_expression", True).alias("expression"),
                                F.first("subpartition_expression", True).alias("sub_expression")))
    parts = (C.partitions(cat).withColumn("translated_key", translate_expression(F.col("key")))
             .join(raw.drop("sub_expression"), table))
    subs = (C.subpartitions(cat).withColumn("translated_key", translate_expression(F.col("key")))
            .join(raw.select(*table, F.col("sub_expression").alias("expression")), table))
    return {
        "objects": set_migrate(cat).join(raw.select("server", "schema", F.col("table_name").alias("object_name"),
                                                    F.lit(True).alias("partitioned")),
                                         ["server", "schema", "object_name"], "left"),
        "columns": stored_columns(cat),
        "source_checks": source_checks(cat).select("*", flag),
        "keys": C.keys(cat).select("*", flag),
        "checks": C.checks(cat).select("*", flag),
        "foreign_keys": C.foreign_keys(cat).select("*", flag),
        "indexes": C.indexes(cat).select("*", flag),
        "index_columns": C.index_columns(cat).select("*", flag),
        "partitions": parts.select("*", flag),
        "subpartitions": subs.select("*", flag),
        "sequences": C.sequences(cat).select("*", flag),
        "identity": identity_plan(cat).select("*", flag),
    }


def write_plan(cat: Catalog, plan_dir: str) -> dict[str, str]:
    """Write the plan's tables partitioned by server; a server's new plan replaces its old one."""
    from ..workspace import replace_servers, run_concurrently

    servers = cat.schemata.select("server").distinct()
    paths = {name: f"{plan_dir.rstrip('/')}/{name}" for name in plan_tables(cat)}

    def write(name, df):
        def go():
            replace_servers(df, paths[name], servers)
        return go
    run_concurrently([write(n, d) for n, d in plan_tables(cat).items()])
    return paths


# Columns of the stored plan that a copy reads.
STORED = {
    "objects": "server string, schema string, object_name string, kind string, migrate boolean, partitioned boolean",
    "columns": "server string, schema string, table_name string, column_name string, position int, type_name string, "
               "column_type string, target_type string, spark_type string, nullable boolean, default_value string, "
               "migrate boolean, numbered boolean, field int, fields int",
    "source_checks": "server string, schema string, table_name string, constraint_name string, clause string, "
                     "migrate boolean",
    "partitions": "server string, schema string, table_name string, partition_name string, type string, key string, "
                  "is_default boolean, values array<string>, translated_key string, expression string, migrate boolean",
    "subpartitions": "server string, schema string, table_name string, partition_name string, "
                     "subpartition_name string, type string, key string, is_default boolean, values array<string>, "
                     "translated_key string, expression string, migrate boolean",
    "sequences": "server string, schema string, sequence_name string, last_value bigint, migrate boolean",
}


def read_plan(spark: SparkSession, plan_dir: str, name: str) -> DataFrame:
    """One table of a stored plan."""
    return spark.read.schema(STORED[name]).parquet(f"{plan_dir.rstrip('/')}/{name}")


def edit_plan(spark: SparkSession, plan_dir: str, name: str, edit: Callable[[DataFrame], DataFrame]) -> None:
    """Replace one table of a stored plan by what ``edit`` makes of it; it must keep the columns.

    The edited rows are checkpointed before the old ones are overwritten.
    """
    from ..workspace import cut_lineage

    edited = cut_lineage(edit(read_plan(spark, plan_dir, name)))
    (edited.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("server")
     .parquet(f"{plan_dir.rstrip('/')}/{name}"))


def customary_edits(spark: SparkSession, plan_dir: str) -> None:
    """Edit a stored plan as a first migration usually needs it.

    Binary columns are left out, defaults are quoted, views are not migrated, and
    ``hr.staff`` gets ranges of hire dates on servers where it is not partitioned.
    """
    edit_plan(spark, plan_dir, "columns", lambda c: exclude_columns(c, F.col("target_type") == "bytea").withColumn(
        "default_value", quote_default(F.col("default_value"))))
    edit_plan(spark, plan_dir, "objects", lambda o: set_migrate_flag(o, "view", F.lit(True), False))
    staff = read_plan(spark, plan_dir, "objects").where(
        (F.col("kind") == "table") & (F.col("schema") == "hr") & (F.col("object_name") == "staff") & F.col("partitioned").isNull())
    edit_plan(spark, plan_dir, "partitions", lambda p: p.unionByName(
        range_partitions(staff.select("server").distinct()), allowMissingColumns=True))


def only_schemas(cat: Catalog, chosen: DataFrame) -> Catalog:
    """The catalog restricted to the chosen (server, schema) pairs, by semi-joins."""
    from ..sources.catalog import Catalog as Cat
    schema_column = {"src_schemata": "schema_name", "src_constraints": "constraint_schema",
                     "src_key_columns": "constraint_schema", "src_routines": "routine_schema",
                     "src_parameters": "specific_schema", "src_triggers": "trigger_schema"}
    out = Cat(cat.spark, cat.root, cat.suffix)
    from ..sources.schemas import CATALOG_TABLES
    for name in CATALOG_TABLES:
        col = schema_column.get(name, "table_schema")
        keep = chosen.select("server", F.col("schema").alias(col)).distinct()
        out._frames[name] = cat.table(name).join(keep, ["server", col], "left_semi")
    return out


def stage_plan(cat: Catalog, plan_dir: str | None = None, schemas: DataFrame | None = None
               ) -> DataFrame:
    """The plan's columns; written with the rest of the plan if ``plan_dir`` is given.

    ``schemas`` (server, schema) chooses what to plan; by default every user
    schema of every server.
    """
    if schemas is not None:
        cat = only_schemas(cat, schemas)
    if plan_dir is not None:
        write_plan(cat, plan_dir)
    return plan_columns(cat)


def read_table_columns(cat: Catalog, schema: str = "hr", table: str = "staff") -> DataFrame:
    """Typed, ordered column list with which ``schema.table`` of each server is read.

    ``sources.rows.typed_columns`` applies such a list to the exported rows.
    """
    c = cat.columns.filter((F.col("table_schema") == schema) & (F.col("table_name") == table))
    return c.select("server", F.col("ordinal_position").alias("position"), "column_name",
                    _spark_type().alias("spark_type"),
                    (F.col("is_nullable") == "YES").alias("nullable"))


TRANSLATE_TYPES_SQL = f"""
SELECT server, table_schema AS schema, table_name, column_name, data_type AS type_name,
  CASE
    WHEN data_type IN ('tinyint', 'tinyint unsigned', 'smallint', 'year') THEN 'smallint'
    WHEN data_type IN ('smallint unsigned', 'mediumint', 'mediumint unsigned', 'int') THEN 'integer'
    WHEN data_type IN ('int unsigned', 'bigint', 'unsigned') THEN 'bigint'
    WHEN data_type IN ('decimal', 'dec') THEN 'decimal(' || coalesce(CAST(numeric_precision AS VARCHAR), '')
         || ',' || coalesce(CAST(numeric_scale AS VARCHAR), '') || ')'
    WHEN data_type IN ('float', 'double', 'double precision') THEN 'double precision'
    WHEN data_type IN ('bigint unsigned', 'numeric', 'fixed') THEN 'numeric'
    WHEN data_type = 'real' THEN 'real'
    WHEN data_type IN ('tinytext', 'text', 'mediumtext', 'longtext', 'enum', 'set') THEN 'text'
    WHEN data_type = 'char' THEN 'char(' || coalesce(CAST(character_maximum_length AS VARCHAR), '') || ')'
    WHEN data_type = 'varchar' THEN 'varchar(' || coalesce(CAST(character_maximum_length AS VARCHAR), '') || ')'
    WHEN data_type IN ('datetime', 'timestamp') THEN 'timestamp without time zone'
    WHEN data_type = 'time' THEN 'time without time zone'
    WHEN data_type = 'date' THEN 'date'
    WHEN data_type IN ('binary', 'varbinary', 'tinyblob', 'blob', 'mediumblob', 'longblob') THEN 'bytea'
    WHEN data_type = 'bit' THEN 'bit varying'
    WHEN data_type IN ('boolean', 'bool') THEN 'boolean'
    ELSE 'text' END AS target_type
FROM src_columns WHERE table_schema NOT IN {C.SYSTEM_SCHEMAS_SQL}
"""

PLAN_SPARK_TYPES_SQL = f"""
SELECT server, table_schema AS schema, table_name, column_name, data_type, column_type,
  CASE
    WHEN data_type IN ('tinyint', 'year') THEN 'smallint'
    WHEN data_type = 'smallint' THEN CASE WHEN contains(column_type, 'unsigned') THEN 'int' ELSE 'smallint' END
    WHEN data_type = 'mediumint' THEN 'int'
    WHEN data_type = 'int' THEN CASE WHEN contains(column_type, 'unsigned') THEN 'bigint' ELSE 'int' END
    WHEN data_type = 'bigint' THEN CASE WHEN contains(column_type, 'unsigned') THEN 'decimal(20,0)' ELSE 'bigint' END
    WHEN data_type IN ('decimal', 'dec') THEN CASE WHEN p > 38 THEN 'string' ELSE 'decimal(' || p || ',' || s || ')' END
    WHEN data_type IN ('float', 'double') THEN 'double'
    WHEN data_type = 'real' THEN 'float'
    WHEN data_type = 'date' THEN 'date'
    WHEN data_type IN ('datetime', 'timestamp') THEN 'timestamp_ntz'
    WHEN data_type = 'time' THEN 'interval hour to second'
    WHEN data_type IN ('binary', 'varbinary', 'tinyblob', 'blob', 'mediumblob', 'longblob') THEN 'binary'
    WHEN data_type IN ('boolean', 'bool') THEN 'boolean'
    ELSE 'string' END AS spark_type
FROM (SELECT *, CASE WHEN known THEN numeric_precision ELSE coalesce(TRY_CAST(typed[1] AS BIGINT), 10) END AS p,
             CASE WHEN known THEN numeric_scale ELSE coalesce(TRY_CAST(typed[2] AS BIGINT), 0) END AS s
      FROM (SELECT *, numeric_precision IS NOT NULL AND numeric_scale IS NOT NULL AS known,
                   string_split(regexp_extract(column_type, '\\((\\d+(,\\d+)?)\\)', 1), ',') AS typed FROM src_columns))
WHERE table_schema NOT IN {C.SYSTEM_SCHEMAS_SQL}
"""

TRANSLATE_EXPRESSIONS_SQL = f"""
WITH k AS (
  SELECT DISTINCT server, table_schema AS schema, table_name, 'partition' AS level,
         trim(partition_expression, '`') AS key
  FROM src_partitions WHERE partition_name IS NOT NULL AND table_schema NOT IN {C.SYSTEM_SCHEMAS_SQL}
  UNION
  SELECT DISTINCT server, table_schema, table_name, 'subpartition', trim(subpartition_expression, '`')
  FROM src_partitions WHERE partition_name IS NOT NULL AND subpartition_expression IS NOT NULL
    AND table_schema NOT IN {C.SYSTEM_SCHEMAS_SQL})
SELECT *, regexp_replace(regexp_replace(regexp_replace(key,
          '^(?i:unix_timestamp)\\(`([^`]*)`\\)$', 'EXTRACT(epoch FROM \\1)'),
          '^(?i:year)\\(`([^`]*)`\\)$', 'EXTRACT(year FROM \\1)'),
          '^(?i:to_days)\\(`([^`]*)`\\)$', 'EXTRACT(day FROM \\1)') AS translated
FROM k
"""

QUOTE_DEFAULTS_SQL = f"""
SELECT server, table_schema AS schema, table_name, column_name,
  CASE WHEN column_default IS NULL OR column_default = 'CURRENT_TIMESTAMP'
            OR regexp_full_match(column_default, '-?[0-9]+') THEN column_default
       WHEN contains(column_default, '\\') THEN
            'E''' || replace(replace(column_default, '\\', '\\\\'), '''', '''''') || ''''
       ELSE '''' || replace(column_default, '''', '''''') || '''' END AS default_value
FROM src_columns WHERE table_schema NOT IN {C.SYSTEM_SCHEMAS_SQL}
"""

EXCLUDE_COLUMNS_SQL = f"""
SELECT server, schema, table_name, column_name, target_type FROM ({TRANSLATE_TYPES_SQL})
WHERE NOT coalesce(target_type = 'bytea', false)
"""

SET_MIGRATE_SQL = f"""
SELECT server, schema, table_name AS object_name, 'table' AS kind, true AS migrate FROM ({C.TABLES_SQL})
UNION ALL
SELECT server, schema, view_name, 'view', false FROM ({C.VIEWS_SQL})
"""

IDENTITY_PLAN_SQL = f"""
SELECT t.server, t.schema, t.table_name, c.column_name, s.sequence_name, s.last_value + 1 AS start
FROM ({C.TABLES_SQL}) t
JOIN ({C.COLUMNS_SQL}) c ON c.server = t.server AND c.schema = t.schema AND c.table_name = t.table_name
JOIN (SELECT DISTINCT server, schema, table_name, column_name FROM ({C.KEYS_SQL}) WHERE is_primary) k
  ON k.server = t.server AND k.schema = t.schema AND k.table_name = t.table_name
 AND k.column_name = c.column_name
JOIN ({C.SEQUENCES_SQL}) s ON s.server = t.server AND s.schema = t.schema
 AND s.sequence_name = t.table_name || '_seq'
"""

READ_TABLE_SQL = f"""
SELECT server, position, column_name, spark_type, nullable FROM (
  SELECT p.server, c.ordinal_position AS position, p.column_name, p.spark_type,
         c.is_nullable = 'YES' AS nullable, p.schema, p.table_name
  FROM ({PLAN_SPARK_TYPES_SQL}) p JOIN src_columns c ON c.server = p.server
   AND c.table_schema = p.schema AND c.table_name = p.table_name AND c.column_name = p.column_name)
WHERE schema = 'hr' AND table_name = 'staff'
"""

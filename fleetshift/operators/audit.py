"""Fleet audits: reports that size, profile and de-risk a migration before it runs.

All of them are aggregations or joins over whole catalog tables or the whole
export; counts aggregate partially before any shuffle, and per-server
windows are only used where Spark can cut each group early (top-k).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.keys import epoch_seconds
from ..functions.names import user_schema
from ..functions.text import members
from ..functions.values import valid_date
from ..sources.catalog import Catalog
from ..workspace import checked_broadcast, cut_lineage
from . import catalog as C
from .catalog import BYTES_PER_HOUR, ceil_div


def cast_failures(cast: DataFrame) -> DataFrame:
    """(server, column_name, failures): how often each column fails its type or length."""
    return (cast.select("server", F.explode("cast_errors").alias("column_name"))
            .groupBy("server", "column_name").agg(F.count(F.lit(1)).alias("failures")))


def enum_members(cat: Catalog) -> DataFrame:
    """One row per member of every enum and set column, quotes undone, in order."""
    c = cat.columns.filter(user_schema("table_schema") & F.col("data_type").isin("enum", "set"))
    return c.select("server", F.col("table_schema").alias("schema"), "table_name", "column_name",
                    F.col("data_type").alias("kind"),
                    F.posexplode(members(F.col("column_type"))).alias("pos", "member")) \
        .select("server", "schema", "table_name", "column_name", "kind",
                (F.col("pos") + 1).cast("int").alias("position"), "member")


def charset_audit(cat: Catalog) -> DataFrame:
    """User schemas whose default character set is not utf8mb4, with their table counts."""
    s = cat.schemata.filter(user_schema("schema_name")
                            & ~F.coalesce(F.col("default_character_set_name") == "utf8mb4",
                                          F.lit(False)))
    t = (cat.tables.filter(F.col("table_type") == "BASE TABLE")
         .groupBy("server", F.col("table_schema").alias("schema_name"))
         .agg(F.count(F.lit(1)).alias("tables")))
    return (s.join(t, ["server", "schema_name"], "left")
            .select("server", F.col("schema_name").alias("schema"),
                    F.col("default_character_set_name").alias("charset"),
                    F.col("default_collation_name").alias("collation"),
                    F.coalesce("tables", F.lit(0)).cast("bigint").alias("tables")))


def case_collisions(rows: DataFrame, column: str = "email") -> DataFrame:
    """Values equal under case folding but spelled differently, per server.

    Rows are counted per exact value first, so each folded group only
    combines its distinct spellings.
    """
    exact = (rows.filter(F.col(column).isNotNull())
             .groupBy("server", F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")))
    return (exact.groupBy("server", F.lower("value").alias("folded"))
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"))
            .filter(F.col("spellings") >= 2)
            .select("server", "folded", F.col("spellings").cast("bigint"),
                    F.col("rows").cast("bigint")))


def name_collisions(cat: Catalog) -> DataFrame:
    """Generated index and key names used by two or more tables of one target schema."""
    idx = C.indexes(cat).select("server", "schema", "table_name", F.col("index_name").alias("name"))
    key = C.keys(cat).select("server", "schema", "table_name", F.col("constraint_name").alias("name"))
    names = idx.unionByName(key).distinct()
    return (names.groupBy("server", "schema", "name").agg(F.count(F.lit(1)).alias("tables"))
            .filter(F.col("tables") >= 2).select("server", "schema", "name",
                                                 F.col("tables").cast("bigint")))


def dropped_routines(cat: Catalog) -> DataFrame:
    """Routines without parameters, which the functions table leaves out."""
    r = cat.routines.filter(user_schema("routine_schema"))
    p = (cat.parameters.filter(F.col("ordinal_position") > 0)
         .select("server", F.col("specific_schema").alias("routine_schema"),
                 F.col("specific_name").alias("routine_name")).distinct())
    return (r.join(p, ["server", "routine_schema", "routine_name"], "left_anti")
            .select("server", F.col("routine_schema").alias("schema"), "routine_name",
                    "routine_type",
                    F.octet_length("routine_definition").cast("bigint").alias("definition_bytes")))


def reference_edges(cat: Catalog) -> tuple[DataFrame, DataFrame]:
    """All base tables, and which of them (``r_schema``, ``r_table``) another one references."""
    nodes = C.tables(cat).select("server", "schema", "table_name").distinct()
    fk = C.foreign_keys(cat)
    edges = (fk.select("server", "schema", "table_name",
                       F.col("remote_schema").alias("r_schema"),
                       F.col("remote_table").alias("r_table")).distinct()
             .filter(~((F.col("schema") == F.col("r_schema"))
                       & (F.col("table_name") == F.col("r_table"))))
             .join(nodes, ["server", "schema", "table_name"], "left_semi")
             .join(nodes.select("server", F.col("schema").alias("r_schema"),
                                F.col("table_name").alias("r_table")),
                   ["server", "r_schema", "r_table"], "left_semi"))
    return nodes, edges


def table_bytes(cat: Catalog) -> DataFrame:
    """Data size of every base table; unknown and negative sizes count as 0."""
    return C.tables(cat).join(
        cat.tables.select("server", F.col("table_schema").alias("schema"), "table_name", "data_length"),
        ["server", "schema", "table_name"]).groupBy("server", "schema", "table_name").agg(
        F.greatest(F.coalesce(F.max("data_length"), F.lit(0)), F.lit(0)).cast("bigint").alias("bytes"))


def fk_load_order(cat: Catalog) -> DataFrame:
    """Load level of every table by its foreign keys; NULL on or behind a cycle.

    Level 0 tables reference nothing; a table's level is 1 + the greatest
    level of the tables it references.  Levels are found by iterating to a
    fixpoint: each round joins the edges of still unresolved tables with the
    levels known so far and resolves the tables whose referenced tables all
    have levels.
    The rounds are as many as the longest reference chain; tables still
    unresolved at the fixpoint lie on a cycle or depend on one.  The level
    table is checkpointed every round so the plan stays short.
    """
    nodes, edges = reference_edges(cat)
    edges = cut_lineage(edges)
    out_degree = edges.groupBy("server", "schema", "table_name").agg(F.count(F.lit(1)).alias("deg"))
    levels = cut_lineage(nodes.join(out_degree, ["server", "schema", "table_name"], "left_anti")
                         .withColumn("level", F.lit(0)))
    known = levels.count()
    while True:
        lv = levels.select("server", F.col("schema").alias("r_schema"),
                           F.col("table_name").alias("r_table"), F.col("level").alias("r_level"))
        pending = edges.join(levels.select("server", "schema", "table_name"),
                             ["server", "schema", "table_name"], "left_anti")
        resolved = (pending.join(lv, ["server", "r_schema", "r_table"], "left")
                    .groupBy("server", "schema", "table_name")
                    .agg(F.count(F.lit(1)).alias("n"), F.count("r_level").alias("k"),
                         F.max("r_level").alias("m"))
                    .filter(F.col("n") == F.col("k"))
                    .select("server", "schema", "table_name", (F.col("m") + 1).alias("level")))
        levels = levels.unionByName(resolved)
        levels = cut_lineage(levels)
        n = levels.count()
        if n == known:
            break
        known = n
    return (nodes.join(levels, ["server", "schema", "table_name"], "left")
            .select("server", "schema", "table_name", F.col("level").cast("int")))


def load_waves(cat: Catalog, wave_bytes: int = BYTES_PER_HOUR) -> DataFrame:
    """Waves in which each server's tables can be copied side by side, in a safe order.

    Tables of one foreign-key level are taken from the largest down and cut
    into waves of about ``wave_bytes``, by default an hour of copying.  Tables
    without a level, in or behind a reference cycle, come last.
    """
    sizes = table_bytes(cat)
    before = (Window.partitionBy("server", "level").orderBy(F.desc("bytes"), "schema", "table_name")
              .rowsBetween(Window.unboundedPreceding, -1))
    total = F.coalesce(F.sum("bytes").over(before), F.lit(0))
    waves = Window.partitionBy("server").orderBy(F.col("level").asc_nulls_last(), "slot")
    return (fk_load_order(cat).join(sizes, ["server", "schema", "table_name"])
            .withColumn("slot", (total - total % F.lit(wave_bytes)) / F.lit(wave_bytes))
            .select("server", "schema", "table_name", "level", "bytes",
                    F.dense_rank().over(waves).cast("int").alias("wave")))


def migration_units(cat: Catalog) -> DataFrame:
    """Schemas of a server that foreign keys connect and that must move together.

    A unit is named after its first schema.  Every schema starts as its own
    unit and takes the first name among its neighbours' until none changes,
    in as many rounds as the longest chain of schemas.  References to schemas
    that the server doesn't have count for nothing.
    """
    nodes = cut_lineage(C.schemas(cat).distinct())
    there = C.foreign_keys(cat).select("server", "schema", F.col("remote_schema").alias("other"))
    back = there.select("server", F.col("other").alias("schema"), F.col("schema").alias("other"))
    links = cut_lineage(there.union(back).where(F.col("schema") != F.col("other")).distinct()
                        .join(nodes, ["server", "schema"], "left_semi")
                        .join(nodes.withColumnRenamed("schema", "other"), ["server", "other"], "left_semi"))
    units, moved = nodes.withColumn("unit", F.col("schema")), True
    while moved:
        near = (links.join(units.withColumnRenamed("schema", "other"), ["server", "other"])
                .groupBy("server", "schema").agg(F.min("unit").alias("near")))
        step = cut_lineage(units.join(near, ["server", "schema"], "left"))
        moved = not step.where(F.col("near") < F.col("unit")).isEmpty()
        units = step.select("server", "schema", F.least("unit", "near").alias("unit"))
    sizes = (cat.tables.where(user_schema("table_schema") & (F.col("table_type") == "BASE TABLE"))
             .groupBy("server", F.col("table_schema").alias("schema"))
             .agg(F.count(F.lit(1)).alias("tables"), F.sum("data_length").alias("bytes")))
    unit = Window.partitionBy("server", "unit")
    return units.join(sizes, ["server", "schema"], "left").select(
        "server", "schema", "unit", F.count(F.lit(1)).over(unit).alias("unit_schemas"),
        F.coalesce(F.sum("tables").over(unit), F.lit(0)).cast("bigint").alias("unit_tables"),
        F.coalesce(F.sum("bytes").over(unit), F.lit(0)).cast("bigint").alias("unit_bytes"))


PROFILE_COLUMNS = ("id", "first_name", "last_name", "email", "hired", "separated", "job_code",
                   "store_id", "manager_id", "grade", "skills", "salary", "photo",
                   "last_update", "extracted_at")


def column_profile(rows: DataFrame, columns=PROFILE_COLUMNS, rsd: float = 0.01) -> DataFrame:
    """Per server and column: rows, NULLs, approximate distinct values and longest value.

    NULLs and lengths (characters for text, bytes for binary) come from one
    aggregation per server.  Distinct values are estimated with one
    HyperLogLog++ sketch per (server, column): the rows are unpivoted into
    (column, 64-bit hash of the value) pairs, and the sketches are merged
    map-side, so only sketches are shuffled, never the values.
    """
    types = dict(rows.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        col = F.col(c)
        length = (F.char_length(col) if types[c] == "string"
                  else F.octet_length(col) if types[c] == "binary" else None)
        aggs += [F.sum(F.when(col.isNull(), 1).otherwise(0)).alias(f"_n{i}"),
                 (F.max(length) if length is not None else F.lit(None)).cast("bigint").alias(f"_l{i}")]
    per = rows.groupBy("server").agg(*aggs)
    long = per.select("server", "_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("nulls"),
                 F.col(f"_l{i}").alias("max_length")) for i, c in enumerate(columns)])).alias("x"))
    hashed = rows.select("server", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("h"))
        for c in columns])).alias("v")).select("server", "v.column_name", "v.h")
    distinct = (hashed.filter(F.col("h").isNotNull()).groupBy("server", "column_name")
                .agg(F.approx_count_distinct("h", rsd).cast("double").alias("distinct_estimate")))
    return (long.select("server", "x.column_name", F.col("_rows").cast("bigint").alias("rows"),
                        "x.nulls", "x.max_length")
            .join(distinct, ["server", "column_name"], "left")
            .select("server", "column_name", "rows", "nulls",
                    F.coalesce("distinct_estimate", F.lit(0.0)).alias("distinct_estimate"),
                    "max_length"))


def salary_quantiles(cast: DataFrame, column: str = "salary", accuracy: int = 100000) -> DataFrame:
    """(server, n, p50, p90) of the valid values; quantiles from mergeable sketches."""
    v = cast.filter(F.col(column).isNotNull())
    return v.groupBy("server").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(column).cast("double"), [0.5, 0.9], accuracy).alias("q")) \
        .select("server", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def fleet_type_census(translated: DataFrame) -> DataFrame:
    """How often each source type occurs across the fleet and what it maps to."""
    return translated.groupBy("type_name", "target_type").agg(
        F.count(F.lit(1)).alias("columns"),
        F.countDistinct("server").alias("servers"),
        F.countDistinct("server", "schema", "table_name").alias("tables"))


def schema_drift(cat: Catalog) -> DataFrame:
    """Tables that several servers hold under one name but with different definitions.

    A definition is the ordered list of (name, type, nullable, default); it
    is built per server and table, encoded as JSON text, and compared per
    (schema, table_name).
    """
    base = (cat.tables.filter(user_schema("table_schema") & (F.col("table_type") == "BASE TABLE"))
            .select("server", "table_schema", "table_name").distinct())
    col = F.struct("ordinal_position", "column_name", "column_type", "is_nullable", "column_default")
    ordered = F.array_sort(F.collect_list(col))
    defs = (cat.columns.groupBy("server", "table_schema", "table_name")
            .agg(F.to_json(F.transform(ordered, lambda c: F.struct(
                c["column_name"].alias("n"), c["column_type"].alias("t"),
                c["is_nullable"].alias("nl"), c["column_default"].alias("d"))))
                 .alias("definition")))
    per = base.join(defs, ["server", "table_schema", "table_name"], "left") \
        .withColumn("definition", F.coalesce("definition", F.lit("[]")))
    variants = (per.groupBy("table_schema", "table_name", "definition")
                .agg(F.count(F.lit(1)).alias("n")))
    return (variants.groupBy("table_schema", "table_name")
            .agg(F.sum("n").alias("servers"), F.count(F.lit(1)).alias("variants"),
                 F.max("n").alias("common_servers"))
            .filter(F.col("servers") >= 2)
            .select(F.col("table_schema").alias("schema"), "table_name",
                    *[F.col(c).cast("bigint") for c in ("servers", "variants", "common_servers")]))


def largest_tables(cat: Catalog, top: int = 10) -> DataFrame:
    """The ``top`` largest base tables of each server by data size (a top-k report).

    ``row_number() <= top`` lets Spark keep only the top rows of each group
    before the shuffle, so a server with many tables does not sort them all
    in one task.
    """
    t = cat.tables.filter(user_schema("table_schema") & (F.col("table_type") == "BASE TABLE"))
    w = Window.partitionBy("server").orderBy(F.col("data_length").desc_nulls_last(),
                                             F.col("table_schema"), F.col("table_name"))
    return (t.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("server", F.col("rank").cast("int"), F.col("table_schema").alias("schema"),
                    "table_name", "data_length"))


def late_changes(rows: DataFrame, snapshot_time) -> DataFrame:
    """Rows changed after the catalog snapshot, per server."""
    late = rows.filter(F.col("last_update") > F.lit(snapshot_time).cast("timestamp_ntz"))
    return late.groupBy("server").agg(
        F.count(F.lit(1)).alias("late_rows"), F.countDistinct("id").alias("late_ids"),
        F.max("last_update").alias("last_change"))


def exact_repeats(rows: DataFrame) -> DataFrame:
    """Rows, distinct rows and repeated rows per server (all columns compared).

    Binary values are compared by their SHA-256, so that they aren't shuffled.
    """
    keys = [F.sha2(c, 256).alias(c) if t == "binary" else F.col(c) for c, t in rows.dtypes]
    per_row = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("server").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows")) \
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def zero_dates(rows: DataFrame, columns=("hired", "separated")) -> DataFrame:
    """Zero, invalid and missing date texts per server and column."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c)
        aggs += [F.sum(F.when(v == "0000-00-00", 1).otherwise(0)).alias(f"_z{i}"),
                 F.sum(F.when(v.isNotNull() & (v != "0000-00-00") & valid_date(v).isNull(), 1)
                       .otherwise(0)).alias(f"_i{i}"),
                 F.sum(F.when(v.isNull(), 1).otherwise(0)).alias(f"_n{i}")]
    per = rows.groupBy("server").agg(*aggs)
    long = per.select("server", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_z{i}").cast("bigint").alias("zero_dates"),
                 F.col(f"_i{i}").cast("bigint").alias("invalid_dates"),
                 F.col(f"_n{i}").cast("bigint").alias("nulls")) for i, c in enumerate(columns)]))
        .alias("x"))
    return long.select("server", "x.*")


def identity_collisions(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """Servers where numbering missing ids from the start would reuse supplied ids."""
    per = rows.groupBy("server").agg(F.max("id").alias("max_supplied_id"),
                                     F.sum(F.when(F.col("id").isNull(), 1).otherwise(0))
                                     .cast("bigint").alias("missing_ids"))
    per = per.join(starts, "server", "left")
    ranges = checked_broadcast(per.filter(F.col("start").isNotNull() & (F.col("missing_ids") > 0))
                               .select("server", "start", "missing_ids"))
    ids = rows.filter(F.col("id").isNotNull()).select("server", "id").distinct()
    hits = (ids.join(ranges, "server")
            .filter((F.col("id") >= F.col("start"))
                    & (F.col("id") <= F.col("start") + F.col("missing_ids") - 1))
            .groupBy("server").agg(F.count(F.lit(1)).alias("hits")))
    return (per.join(hits, "server", "left")
            .select("server", "start", "max_supplied_id", "missing_ids",
                    F.when(F.col("start").isNull(), F.lit(None))
                    .otherwise(F.coalesce("hits", F.lit(0))).cast("bigint").alias("colliding_ids")))


def storage_rollup(segments: DataFrame) -> DataFrame:
    """Table and index bytes per schema, per server (schema NULL) and fleet-wide (both NULL)."""
    return (segments.rollup("server", "schema").agg(
        F.coalesce(F.sum(F.when(F.col("segment_type") == "TABLE", F.col("bytes"))), F.lit(0))
        .cast("bigint").alias("table_bytes"),
        F.coalesce(F.sum(F.when(F.col("segment_type") == "INDEX", F.col("bytes"))), F.lit(0))
        .cast("bigint").alias("index_bytes")))


def prune_partitions(parts: DataFrame, first_day, last_day, column: str = "hired") -> DataFrame:
    """Partitions that can hold rows whose ``column`` lies in [first_day, last_day].

    RANGE partitions on year(column) or unix_timestamp(column) are kept when
    their [lower, upper) interval meets the filter's interval; MINVALUE and
    MAXVALUE are open.  Partitions keyed on anything else are all kept.
    """
    key = F.lower(F.regexp_replace("key", r"\s", ""))
    on_year = key == f"year(`{column}`)"
    on_epoch = key == f"unix_timestamp(`{column}`)"
    lo, hi = F.col("values")[0], F.col("values")[1]
    lo_n = F.when(lo != "MINVALUE", lo.try_cast("bigint"))
    hi_n = F.when(hi != "MAXVALUE", hi.try_cast("bigint"))
    y0, y1 = first_day.year, last_day.year + 1
    d0 = F.lit(first_day).cast("date")
    d1 = F.date_add(F.lit(last_day).cast("date"), 1)
    a = F.when(on_year, F.lit(y0).cast("bigint")).otherwise(epoch_seconds(d0))
    b = F.when(on_year, F.lit(y1).cast("bigint")).otherwise(epoch_seconds(d1))
    meets = (lo_n.isNull() | (lo_n < b)) & (hi_n.isNull() | (hi_n > a))
    keep = ~((F.col("type") == "RANGE") & (on_year | on_epoch)) | meets
    return parts.filter(keep).select("server", "partition_name")


def latest_rows(rows: DataFrame, key=("server", "id"), order=("last_update", "extracted_at")
                ) -> DataFrame:
    """One current row per key: greatest ``order``, then greatest row in column order.

    ``max`` of a struct compares field by field with NULLs first and binary
    values as unsigned bytes; it is an ordinary aggregate, so it combines
    map-side and the result does not depend on input order or repeats.
    """
    cols = rows.columns
    pick = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                          *[F.col(c) for c in cols])).alias("_best")
    return (rows.filter(F.col(key[-1]).isNotNull()).groupBy(*key).agg(pick)
            .select(*[F.col("_best")[c].alias(c) for c in cols]))


# The same reports written as SQL over the source tables (DuckDB dialect), used
# by the tests as an independent statement of each result.

ENUM_MEMBERS_SQL = f"""
SELECT server, table_schema AS schema, table_name, column_name, data_type AS kind,
       CAST(pos AS INTEGER) AS position, replace(m, '''''', '''') AS member
FROM (SELECT *, unnest(regexp_extract_all(column_type, '''((?:[^'']|'''')*)''', 1)) AS m,
             generate_subscripts(regexp_extract_all(column_type, '''((?:[^'']|'''')*)''', 1), 1) AS pos
      FROM src_columns
      WHERE data_type IN ('enum', 'set') AND table_schema NOT IN {C.SYSTEM_SCHEMAS_SQL})
"""

CHARSET_AUDIT_SQL = f"""
SELECT s.server, s.schema_name AS schema, s.default_character_set_name AS charset,
       s.default_collation_name AS collation,
       (SELECT count(*) FROM src_tables t WHERE t.server = s.server
          AND t.table_schema = s.schema_name AND t.table_type = 'BASE TABLE') AS tables
FROM src_schemata s
WHERE s.schema_name NOT IN {C.SYSTEM_SCHEMAS_SQL}
  AND NOT coalesce(s.default_character_set_name = 'utf8mb4', false)
"""

NAME_COLLISIONS_SQL = f"""
SELECT server, schema, name, count(*) AS tables FROM (
  SELECT server, schema, table_name, index_name AS name FROM ({C.INDEXES_SQL})
  UNION
  SELECT server, schema, table_name, constraint_name FROM ({C.KEYS_SQL}))
GROUP BY server, schema, name HAVING count(*) >= 2
"""

DROPPED_ROUTINES_SQL = f"""
SELECT r.server, r.routine_schema AS schema, r.routine_name, r.routine_type,
       CAST(octet_length(encode(r.routine_definition)) AS BIGINT) AS definition_bytes
FROM src_routines r
WHERE r.routine_schema NOT IN {C.SYSTEM_SCHEMAS_SQL}
  AND NOT EXISTS (SELECT 1 FROM src_parameters p WHERE p.server = r.server
                  AND p.specific_schema = r.routine_schema AND p.specific_name = r.routine_name
                  AND p.ordinal_position > 0)
"""

UNSUPPORTED_PARTITIONING_SQL = f"""
SELECT server, table_schema AS schema, table_name, first(partition_method) AS partition_method,
       count(DISTINCT partition_name) AS partitions
FROM src_partitions
WHERE partition_name IS NOT NULL AND table_schema NOT IN {C.SYSTEM_SCHEMAS_SQL}
GROUP BY server, table_schema, table_name
HAVING bool_or(partition_method IS NULL OR partition_method NOT IN ('LIST', 'RANGE', 'HASH')
               OR coalesce(subpartition_method <> 'HASH', false))
"""

SCHEMA_DRIFT_SQL = f"""
WITH base AS (
  SELECT DISTINCT server, table_schema, table_name FROM src_tables
  WHERE table_schema NOT IN {C.SYSTEM_SCHEMAS_SQL} AND table_type = 'BASE TABLE'),
defs AS (
  SELECT b.server, b.table_schema, b.table_name,
         coalesce(CAST(list(struct_pack(n := c.column_name,
                                        t := c.column_type, nl := c.is_nullable,
                                        d := c.column_default)
                            ORDER BY c.ordinal_position, c.column_name, c.column_type,
                                     c.is_nullable, c.column_default)
                       FILTER (WHERE c.column_name IS NOT NULL) AS VARCHAR), '[]') AS def
  FROM base b LEFT JOIN src_columns c ON c.server = b.server AND c.table_schema = b.table_schema
   AND c.table_name = b.table_name
  GROUP BY ALL),
v AS (SELECT table_schema, table_name, def, count(*) AS n FROM defs GROUP BY ALL)
SELECT table_schema AS schema, table_name, sum(n) AS servers, count(*) AS variants,
       max(n) AS common_servers
FROM v GROUP BY ALL HAVING sum(n) >= 2
"""

LARGEST_TABLES_SQL = f"""
SELECT server, CAST(rank AS INTEGER) AS rank, schema, table_name, data_length FROM (
  SELECT server, table_schema AS schema, table_name, data_length,
         row_number() OVER (PARTITION BY server ORDER BY data_length DESC NULLS LAST,
                            table_schema COLLATE "C", table_name COLLATE "C") AS rank
  FROM src_tables WHERE table_schema NOT IN {C.SYSTEM_SCHEMAS_SQL} AND table_type = 'BASE TABLE')
WHERE rank <= 10
"""

STORAGE_ROLLUP_SQL = f"""
SELECT server, schema,
       CAST(coalesce(sum(bytes) FILTER (WHERE segment_type = 'TABLE'), 0) AS BIGINT) AS table_bytes,
       CAST(coalesce(sum(bytes) FILTER (WHERE segment_type = 'INDEX'), 0) AS BIGINT) AS index_bytes
FROM ({C.SEGMENTS_SQL}) GROUP BY ROLLUP (server, schema)
"""

FLEET_TYPE_CENSUS_SQL = f"""
SELECT data_type AS type_name, target_type, count(*) AS columns, count(DISTINCT server) AS servers,
       count(DISTINCT (server, table_schema, table_name)) AS tables
FROM (SELECT *, {{target}} AS target_type FROM src_columns
      WHERE table_schema NOT IN {C.SYSTEM_SCHEMAS_SQL})
GROUP BY ALL
"""

LATE_CHANGES_SQL = """
SELECT server, count(*) AS late_rows, count(DISTINCT id) AS late_ids, max(last_update) AS last_change
FROM staff_rows WHERE last_update > TIMESTAMP '2026-12-01 02:00:00' GROUP BY server
"""

MIGRATION_UNITS_SQL = f"""
WITH RECURSIVE nodes AS (
  SELECT DISTINCT server, schema_name AS schema FROM src_schemata
  WHERE schema_name NOT IN {C.SYSTEM_SCHEMAS_SQL}),
refs AS (
  SELECT k.server, k.constraint_schema AS a, k.referenced_table_schema AS b
  FROM src_key_columns k SEMI JOIN src_constraints r
    ON r.server = k.server AND r.constraint_schema = k.constraint_schema AND r.table_name = k.table_name
   AND r.constraint_name = k.constraint_name AND r.constraint_type = 'FOREIGN KEY'
  WHERE k.referenced_column_name IS NOT NULL),
links AS (
  SELECT l.server, l.a, l.b
  FROM (SELECT server, a, b FROM refs UNION SELECT server, b, a FROM refs) l
  SEMI JOIN nodes n ON n.server = l.server AND n.schema = l.a
  SEMI JOIN nodes m ON m.server = l.server AND m.schema = l.b),
reach AS (
  SELECT server, schema, schema AS other FROM nodes
  UNION
  SELECT r.server, r.schema, l.b FROM reach r JOIN links l ON l.server = r.server AND l.a = r.other),
units AS (SELECT server, schema, min(other) AS unit, count(*) AS unit_schemas FROM reach GROUP BY ALL),
sizes AS (
  SELECT u.server, u.unit, count(t.table_name) AS unit_tables, coalesce(sum(t.data_length), 0) AS unit_bytes
  FROM units u LEFT JOIN src_tables t
    ON t.server = u.server AND t.table_schema = u.schema AND t.table_type = 'BASE TABLE'
  GROUP BY ALL)
SELECT server, schema, unit, unit_schemas, unit_tables, unit_bytes FROM units JOIN sizes USING (server, unit)
"""

EXACT_REPEATS_SQL = """
SELECT server, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows
FROM (SELECT server, id, first_name, last_name, email, hired, separated, job_code, store_id,
             manager_id, grade, skills, salary, photo, last_update, extracted_at, count(*) AS n
      FROM staff_rows GROUP BY ALL)
GROUP BY server
"""

CASE_COLLISIONS_SQL = """
SELECT server, lower(email) AS folded, count(DISTINCT email) AS spellings, count(*) AS rows
FROM staff_rows WHERE email IS NOT NULL
GROUP BY server, lower(email) HAVING count(DISTINCT email) >= 2
"""

CHECK_BLOB_SIZE_SQL = """
SELECT server, count(*) FILTER (WHERE octet_length(photo) > 32767) AS over_limit_rows,
       max(octet_length(photo)) AS max_bytes
FROM staff_rows GROUP BY server
"""

IDENTITY_COLLISIONS_SQL = """
WITH st AS (SELECT server, max(auto_increment) + 1 AS start FROM src_tables
            WHERE table_schema = 'hr' AND table_name = 'staff' AND table_type = 'BASE TABLE'
            GROUP BY server),
per AS (SELECT server, max(id) AS max_supplied_id, count(*) FILTER (WHERE id IS NULL) AS missing_ids
        FROM staff_rows GROUP BY server)
SELECT per.server, st.start, per.max_supplied_id, per.missing_ids,
       CASE WHEN st.start IS NULL THEN NULL
            ELSE (SELECT count(DISTINCT s.id) FROM staff_rows s WHERE s.server = per.server
                  AND s.id BETWEEN st.start AND st.start + per.missing_ids - 1) END AS colliding_ids
FROM per LEFT JOIN st ON st.server = per.server
"""

def orphan_references(cat: Catalog) -> DataFrame:
    """Foreign keys whose referenced table or columns do not exist on the same server.

    Such keys cannot be created on the target.  One row per foreign key, with
    what is missing ('table' or 'column') and the missing columns.
    """
    fk = C.foreign_keys(cat)
    tb = C.tables(cat).select("server", F.col("schema").alias("remote_schema"),
                              F.col("table_name").alias("remote_table"))
    cols = C.columns(cat).select("server", F.col("schema").alias("remote_schema"),
                                 F.col("table_name").alias("remote_table"),
                                 F.col("column_name").alias("remote_column"))
    key = ["server", "remote_schema", "remote_table"]
    no_table = fk.join(tb, key, "left_anti").withColumn("missing", F.lit("table"))
    no_column = (fk.join(tb, key, "left_semi").join(cols, key + ["remote_column"], "left_anti")
                 .withColumn("missing", F.lit("column")))
    return (no_table.unionByName(no_column)
            .groupBy("server", "schema", "table_name", "constraint_name", "remote_schema",
                     "remote_table", "missing")
            .agg(F.array_join(F.array_sort(F.collect_set("remote_column")), ",")
                 .alias("missing_columns")))


# Bytes of source data per parallel JDBC read task.
READ_SPLIT_BYTES = 128 * 1024 * 1024


def jdbc_read_plan(cat: Catalog, split_bytes: int = READ_SPLIT_BYTES) -> DataFrame:
    """How to read each base table in parallel over JDBC.

    A table whose primary key is one integer column is split on it into
    ranges of about ``split_bytes`` of data, between 1 and the last id given
    out (auto_increment - 1, else the row count); other tables are read by
    one task.
    """
    from ..functions.types import spark_type
    t = cat.tables.filter(user_schema("table_schema") & (F.col("table_type") == "BASE TABLE")) \
        .select("server", F.col("table_schema").alias("schema"), "table_name", "auto_increment",
                "table_rows", "data_length")
    pk = (C.keys(cat).filter("is_primary").groupBy("server", "schema", "table_name")
          .agg(F.count(F.lit(1)).alias("n"), F.first("column_name").alias("column_name"))
          .filter(F.col("n") == 1).drop("n"))
    typed = cat.columns.select(
        "server", F.col("table_schema").alias("schema"), "table_name", "column_name",
        spark_type(F.col("data_type"), F.col("column_type"), F.col("numeric_precision"),
                   F.col("numeric_scale")).alias("spark_type"))
    key = (pk.join(typed, ["server", "schema", "table_name", "column_name"])
           .filter(F.col("spark_type").isin("smallint", "int", "bigint"))
           .select("server", "schema", "table_name", F.col("column_name").alias("partition_column")))
    j = t.join(key, ["server", "schema", "table_name"], "left")
    upper = F.greatest(F.coalesce(F.col("auto_increment") - 1, F.col("table_rows"), F.lit(1)),
                       F.lit(1))
    parts = F.greatest(F.lit(1), ceil_div(F.coalesce("data_length", F.lit(0)), split_bytes))
    has_key = F.col("partition_column").isNotNull()
    return j.select(
        "server", "schema", "table_name", "partition_column",
        F.when(has_key, F.lit(1).cast("bigint")).alias("lower_bound"),
        F.when(has_key, upper.cast("bigint")).alias("upper_bound"),
        F.when(has_key, parts).otherwise(F.lit(1)).cast("int").alias("num_partitions"))


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per server and reason; a row with several reasons counts for each."""
    r = quarantine.select("server", F.explode("reasons").alias("reason"))
    return (r.groupBy("server", F.split("reason", ":", 2)[0].alias("kind"),
                      F.split("reason", ":", 2)[1].alias("object"))
            .agg(F.count(F.lit(1)).alias("rows")))


ORPHAN_REFERENCES_SQL = f"""
WITH fk AS ({C.FOREIGN_KEYS_SQL}), t AS ({C.TABLES_SQL}), c AS ({C.COLUMNS_SQL}),
m AS (
  SELECT fk.*, CASE WHEN NOT EXISTS (SELECT 1 FROM t WHERE t.server = fk.server
                       AND t.schema = fk.remote_schema AND t.table_name = fk.remote_table)
                    THEN 'table'
                    WHEN NOT EXISTS (SELECT 1 FROM c WHERE c.server = fk.server
                       AND c.schema = fk.remote_schema AND c.table_name = fk.remote_table
                       AND c.column_name = fk.remote_column) THEN 'column' END AS missing
  FROM fk)
SELECT server, schema, table_name, constraint_name, remote_schema, remote_table, missing,
       array_to_string(list_sort(list(DISTINCT remote_column)), ',') AS missing_columns
FROM m WHERE missing IS NOT NULL GROUP BY ALL
"""


def column_drift(cat: Catalog) -> DataFrame:
    """Columns whose definition on a server differs from the fleet's most common one.

    A definition is (column_type, is_nullable, column_default) of one
    (schema, table_name, column_name) of a base table.  The most common
    definition wins, ties broken by the smaller definition text; every server
    whose definition differs gets one row, so per-server casts can be planned.
    The window ranks the few variants of each column, never the rows.
    """
    base = (cat.tables.filter(user_schema("table_schema") & (F.col("table_type") == "BASE TABLE"))
            .select("server", "table_schema", "table_name").distinct())
    cols = cat.columns.join(base, ["server", "table_schema", "table_name"], "left_semi")
    key = ["table_schema", "table_name", "column_name"]
    # definition text: fields separated by U+001F, NULL written as U+0001
    defn = F.concat_ws("\u001f", *[F.coalesce(F.col(c), F.lit("\u0001"))
                                   for c in ("column_type", "is_nullable", "column_default")])
    with_def = cols.select("server", *key, "column_type", "is_nullable", "column_default",
                           defn.alias("definition"))
    variants = with_def.groupBy(*key, "definition").agg(
        F.count(F.lit(1)).alias("n"), F.first("column_type").alias("common_type"),
        F.first("is_nullable").alias("common_nullable"),
        F.first("column_default").alias("common_default"))
    rank = Window.partitionBy(*key).orderBy(F.col("n").desc(), F.col("definition"))
    common = (variants.withColumn("r", F.row_number().over(rank)).filter(F.col("r") == 1)
              .select(*key, F.col("definition").alias("common_definition"), "common_type",
                      "common_nullable", "common_default"))
    return (with_def.join(common, key)
            .filter(F.col("definition") != F.col("common_definition"))
            .select("server", F.col("table_schema").alias("schema"), "table_name", "column_name",
                    "column_type", "common_type", "is_nullable", "common_nullable",
                    "column_default", "common_default"))


def clustering_index(cat: Catalog) -> DataFrame:
    """Per base table, the secondary index whose order best serves as file sort order.

    Candidates are visible, non-primary BTREE indexes; the one whose first
    column has the most distinct values (cardinality) wins, ties by name.
    Its columns, in index order with their directions, are what
    ``cluster_by_index`` sorts the written files by.
    """
    s = cat.statistics.filter(user_schema("table_schema") & (F.col("index_name") != "PRIMARY")
                              & (F.col("is_visible").isNull() | (F.col("is_visible") == "YES"))
                              & (F.col("index_type") == "BTREE"))
    key = ["server", "table_schema", "table_name", "index_name"]
    per_index = s.groupBy(*key).agg(
        F.max(F.when(F.col("seq_in_index") == 1, F.col("cardinality"))).alias("cardinality"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(
            "seq_in_index", F.concat_ws(" ", F.coalesce("column_name", "expression"),
                                        F.when(F.col("collation") == "D", F.lit("DESC"))
                                        .otherwise(F.lit("ASC"))).alias("c")))),
            lambda x: x["c"]), ", ").alias("columns"))
    best = Window.partitionBy("server", "table_schema", "table_name").orderBy(
        F.col("cardinality").desc_nulls_last(), F.col("index_name"))
    return (per_index.withColumn("r", F.row_number().over(best)).filter(F.col("r") == 1)
            .select("server", F.col("table_schema").alias("schema"), "table_name", "index_name",
                    "columns", "cardinality"))


COLUMN_DRIFT_SQL = f"""
WITH base AS (SELECT DISTINCT server, table_schema, table_name FROM src_tables
              WHERE table_schema NOT IN {C.SYSTEM_SCHEMAS_SQL} AND table_type = 'BASE TABLE'),
d AS (SELECT c.server, c.table_schema, c.table_name, c.column_name, c.column_type, c.is_nullable,
             c.column_default,
             concat_ws(chr(31), coalesce(c.column_type, chr(1)), coalesce(c.is_nullable, chr(1)),
                       coalesce(c.column_default, chr(1))) AS definition
      FROM src_columns c JOIN base b ON b.server = c.server AND b.table_schema = c.table_schema
       AND b.table_name = c.table_name),
v AS (SELECT table_schema, table_name, column_name, definition, count(*) AS n,
             first(column_type) AS common_type, first(is_nullable) AS common_nullable,
             first(column_default) AS common_default
      FROM d GROUP BY ALL),
w AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY table_schema, table_name, column_name
                                                ORDER BY n DESC, definition COLLATE "C") = 1)
SELECT d.server, d.table_schema AS schema, d.table_name, d.column_name, d.column_type,
       w.common_type, d.is_nullable, w.common_nullable, d.column_default, w.common_default
FROM d JOIN w USING (table_schema, table_name, column_name)
WHERE d.definition <> w.definition
"""

CLUSTERING_INDEX_SQL = f"""
WITH s AS (SELECT * FROM src_statistics
           WHERE table_schema NOT IN {C.SYSTEM_SCHEMAS_SQL} AND index_name <> 'PRIMARY'
             AND (is_visible IS NULL OR is_visible = 'YES') AND index_type = 'BTREE'),
per AS (SELECT server, table_schema, table_name, index_name,
               max(cardinality) FILTER (WHERE seq_in_index = 1) AS cardinality,
               string_agg(concat_ws(' ', coalesce(column_name, expression),
                                    CASE WHEN "collation" = 'D' THEN 'DESC' ELSE 'ASC' END), ', '
                          ORDER BY seq_in_index,
                                   concat_ws(' ', coalesce(column_name, expression),
                                    CASE WHEN "collation" = 'D' THEN 'DESC' ELSE 'ASC' END)) AS columns
        FROM s GROUP BY ALL)
SELECT server, table_schema AS schema, table_name, index_name, columns, cardinality FROM per
QUALIFY row_number() OVER (PARTITION BY server, table_schema, table_name
                           ORDER BY cardinality DESC NULLS LAST, index_name COLLATE "C") = 1
"""

"""Catalog jobs: the normalized catalog tables, the snapshot, and fleet summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as C
from ..sources import catalog as S
from ..workspace import job_dir, replace_servers, run_concurrently


def _cat(spark: SparkSession, source: str) -> S.Catalog:
    return S.read_catalog(spark, source)


def schemas(spark: SparkSession, source: str) -> DataFrame:
    return C.schemas(_cat(spark, source))


def tables(spark: SparkSession, source: str) -> DataFrame:
    return C.tables(_cat(spark, source))


def columns(spark: SparkSession, source: str) -> DataFrame:
    return C.columns(_cat(spark, source))


def checks(spark: SparkSession, source: str) -> DataFrame:
    return C.checks(_cat(spark, source))


def foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    return C.foreign_keys(_cat(spark, source))


def keys(spark: SparkSession, source: str) -> DataFrame:
    return C.keys(_cat(spark, source))


def views(spark: SparkSession, source: str) -> DataFrame:
    return C.views(_cat(spark, source))


def functions(spark: SparkSession, source: str) -> DataFrame:
    return C.functions(_cat(spark, source))


def sequences(spark: SparkSession, source: str) -> DataFrame:
    return C.sequences(_cat(spark, source))


def index_columns(spark: SparkSession, source: str) -> DataFrame:
    return C.index_columns(_cat(spark, source))


def indexes(spark: SparkSession, source: str) -> DataFrame:
    return C.indexes(_cat(spark, source))


def partitions(spark: SparkSession, source: str) -> DataFrame:
    return C.partitions(_cat(spark, source))


def subpartitions(spark: SparkSession, source: str) -> DataFrame:
    return C.subpartitions(_cat(spark, source))


def triggers(spark: SparkSession, source: str) -> DataFrame:
    return C.triggers(_cat(spark, source))


def table_privs(spark: SparkSession, source: str) -> DataFrame:
    return C.table_privs(_cat(spark, source))


def column_privs(spark: SparkSession, source: str) -> DataFrame:
    return C.column_privs(_cat(spark, source))


def segments(spark: SparkSession, source: str) -> DataFrame:
    return C.segments(_cat(spark, source))


def migration_cost_estimate(spark: SparkSession, source: str) -> DataFrame:
    return C.migration_cost_estimate(_cat(spark, source))


def snapshot_catalog(spark: SparkSession, source: str, snapshot_dir: str | None = None
                     ) -> DataFrame:
    """Store a validated snapshot of every catalog table, partitioned by server.

    Returns (server, catalog_table, rows) read back from the snapshot.
    """
    target = snapshot_dir or job_dir(spark, source, "catalog")
    failures = S.snapshot_catalog(spark, source, target)
    if failures:
        from ..plans.log import append_log, log_rows
        append_log(log_rows(spark, [("*", "snapshot catalog", None, t, e, 1) for t, e in failures]),
                   target + "/log")
    return S.snapshot_counts(S.read_snapshot(spark, target, tuple(t for t, _ in failures)))


def build_catalog(spark: SparkSession, source: str, target: str | None = None,
                  snapshot_dir: str | None = None) -> DataFrame:
    """Write the eighteen normalized catalog tables of every server from a snapshot.

    Each table is written partitioned by server; rebuilding replaces the
    tables of the servers present.  Returns (server, catalog_view, rows).
    """
    snap = snapshot_dir or job_dir(spark, source, "catalog")
    out = target or job_dir(spark, source, "catalog_tables")
    failed = () if snapshot_dir else tuple(t for t, _ in S.snapshot_catalog(spark, source, snap))
    cat = S.read_snapshot(spark, snap, failed)
    write_catalog_tables(cat, out)
    counts = [spark.read.schema(view(cat).schema).parquet(f"{out}/{name}").groupBy("server")
              .agg(F.count(F.lit(1)).alias("rows"))
              .select("server", F.lit(name).alias("catalog_view"), "rows")
              for name, view in C.CATALOG_VIEWS.items()]
    return reduce(DataFrame.unionByName, counts)


def write_catalog_tables(cat: S.Catalog, out: str) -> None:
    """Write the eighteen catalog tables partitioned by server, submitted together."""
    servers = cat.schemata.select("server").distinct()

    def write(name, fn):
        def go():
            replace_servers(fn(cat), f"{out}/{name}", servers)
        return go
    run_concurrently([write(n, f) for n, f in C.CATALOG_VIEWS.items()])


def fleet_summary(cat: S.Catalog) -> DataFrame:
    """Per-server counts of schemas, tables, views, routines and triggers, bytes and hours."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("server").agg(F.count(F.lit(1)).alias(name))
    cost = C.migration_cost_estimate(cat).groupBy("server").agg(
        F.sum(F.when(F.col("task_type") == "data_migration", F.col("task_content")))
        .cast("bigint").alias("data_bytes"),
        F.sum("migration_hours").cast("bigint").alias("hours"))
    base = count(C.schemas(cat), "schemas")
    for df, name in ((C.tables(cat), "tables"), (C.views(cat), "views"),
                     (C.functions(cat), "routines"), (C.triggers(cat), "triggers")):
        base = base.join(count(df, name), "server", "left")
    base = base.join(cost, "server", "left")
    return base.select(
        "server", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                    for c in ("schemas", "tables", "views", "routines", "triggers")],
        "data_bytes", F.coalesce("hours", F.lit(0)).cast("bigint").alias("hours"))


def assess_fleet(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Per-server migration size and effort; writes the report and the per-schema costs."""
    out = target or job_dir(spark, source, "assessment")
    cat = _cat(spark, source)
    C.migration_cost_estimate(cat).write.mode("overwrite").parquet(f"{out}/cost_per_schema")
    fleet_summary(cat).write.mode("overwrite").parquet(f"{out}/fleet_report")
    return spark.read.parquet(f"{out}/fleet_report")

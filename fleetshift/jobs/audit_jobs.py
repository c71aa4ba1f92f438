"""Audit jobs over the catalog and the staff export of one source folder."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit as A
from ..operators import catalog as C
from ..operators import validate as V
from ..operators.consolidate import consolidate_people
from ..plans import rules as R
from ..plans import stage as P
from ..sources.catalog import read_catalog
from ..workspace import cut_lineage, job_dir, read_existing
from .common import SNAPSHOT_TIME, STAFF, staff

# The hiring window that prune_partitions asks about.
PRUNE_FIRST_DAY = dt.date(2005, 1, 1)
PRUNE_LAST_DAY = dt.date(2009, 12, 31)


def violation_summary(spark: SparkSession, source: str) -> DataFrame:
    """All non-zero row-check findings on the export, per server, kind and object."""
    s = staff(spark, source)
    cat = s.catalog
    nn = V.check_not_null(s.raw, R.not_null_columns(cat, *STAFF)).select(
        "server", F.lit("not_null").alias("kind"), F.col("column_name").alias("object"),
        "violations")
    chk, _ = V.check_predicates(s.cast, R.check_rules(cat, *STAFF))
    chk = chk.select("server", F.lit("check").alias("kind"),
                     F.col("constraint_name").alias("object"), "violations")

    def members(column: str, is_set: bool, kind: str) -> DataFrame:
        m = V.check_members(s.raw, column, R.member_rules(cat, *STAFF, column), is_set)
        return m.groupBy("server").agg(F.sum("rows").alias("violations")).select(
            "server", F.lit(kind).alias("kind"), F.lit(column).alias("object"), "violations")

    uq = V.check_unique(s.cast, R.key_rules(cat, *STAFF), s.spec).select(
        "server", F.lit("unique").alias("kind"), F.col("constraint_name").alias("object"),
        F.col("violating_rows").alias("violations"))
    fk = V.check_foreign_keys(s.cast, R.foreign_key_rules(cat, *STAFF), s.spec).select(
        "server", F.lit("foreign_key").alias("kind"), F.col("constraint_name").alias("object"),
        F.col("orphan_rows").alias("violations"))
    blob = V.check_blob_size(s.raw).select(
        "server", F.lit("blob_size").alias("kind"), F.lit("photo").alias("object"),
        F.col("over_limit_rows").alias("violations"))
    parts = [nn, chk, members("grade", False, "enum"), members("skills", True, "set"), uq, fk, blob]
    out = reduce(DataFrame.unionByName, [p.withColumn("violations", F.col("violations").cast("bigint"))
                                         for p in parts])
    return out.filter(F.col("violations") > 0)


def cast_failures(spark: SparkSession, source: str) -> DataFrame:
    return A.cast_failures(staff(spark, source).cast)


def enum_members(spark: SparkSession, source: str) -> DataFrame:
    return A.enum_members(read_catalog(spark, source))


def charset_audit(spark: SparkSession, source: str) -> DataFrame:
    return A.charset_audit(read_catalog(spark, source))


def case_collisions(spark: SparkSession, source: str) -> DataFrame:
    return A.case_collisions(staff(spark, source).raw)


def name_collisions(spark: SparkSession, source: str) -> DataFrame:
    return A.name_collisions(read_catalog(spark, source))


def dropped_routines(spark: SparkSession, source: str) -> DataFrame:
    return A.dropped_routines(read_catalog(spark, source))


def fk_load_order(spark: SparkSession, source: str) -> DataFrame:
    return A.fk_load_order(read_catalog(spark, source))


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    return A.column_profile(staff(spark, source).raw)


def salary_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return A.salary_quantiles(staff(spark, source).cast)


def fleet_type_census(spark: SparkSession, source: str) -> DataFrame:
    return A.fleet_type_census(P.translate_types(read_catalog(spark, source)))


def unsupported_partitioning(spark: SparkSession, source: str) -> DataFrame:
    return R.unsupported_partitioning(read_catalog(spark, source))


def schema_drift(spark: SparkSession, source: str) -> DataFrame:
    return A.schema_drift(read_catalog(spark, source))


def largest_tables(spark: SparkSession, source: str) -> DataFrame:
    return A.largest_tables(read_catalog(spark, source))


def late_changes(spark: SparkSession, source: str) -> DataFrame:
    return A.late_changes(staff(spark, source).raw, SNAPSHOT_TIME)


def exact_repeats(spark: SparkSession, source: str) -> DataFrame:
    return A.exact_repeats(staff(spark, source).raw)


def zero_dates(spark: SparkSession, source: str) -> DataFrame:
    return A.zero_dates(staff(spark, source).raw)


def identity_collisions(spark: SparkSession, source: str) -> DataFrame:
    s = staff(spark, source)
    return A.identity_collisions(s.raw, s.starts)


def storage_rollup(spark: SparkSession, source: str) -> DataFrame:
    return A.storage_rollup(C.segments(read_catalog(spark, source)))


def prune_partitions(spark: SparkSession, source: str) -> DataFrame:
    parts = C.partitions(read_catalog(spark, source)).filter(
        (F.col("schema") == STAFF[0]) & (F.col("table_name") == STAFF[1]))
    return A.prune_partitions(parts, PRUNE_FIRST_DAY, PRUNE_LAST_DAY)


def staff_latest(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Current row per (server, id), upserted into a target table; returns the target."""
    s = staff(spark, source)
    out = target or job_dir(spark, source, "staff_latest")
    incoming = s.raw
    existing = read_existing(spark, out, incoming.schema)
    merged = A.latest_rows(incoming if existing is None else incoming.unionByName(existing))
    merged = cut_lineage(merged)
    merged.write.mode("overwrite").parquet(out)
    return spark.read.schema(incoming.schema).parquet(out)


def fleet_type_census_sql() -> str:
    """SQL statement of the type census, reusing the type translation's CASE."""
    case = P.TRANSLATE_TYPES_SQL.split("data_type AS type_name,", 1)[1].split("AS target_type", 1)[0]
    return A.FLEET_TYPE_CENSUS_SQL.replace("{target}", case)


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    return A.orphan_references(read_catalog(spark, source))


def jdbc_read_plan(spark: SparkSession, source: str) -> DataFrame:
    return A.jdbc_read_plan(read_catalog(spark, source))


def quarantine_summary(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Rejected staff rows per server and reason, from the staff copy's quarantine.

    Runs (or resumes) the copy first, so the quarantine is complete.
    """
    from ..plans.migrate import CopyTarget
    from .migrate_jobs import copy_staff_resume
    out = target or job_dir(spark, source, "staff_copy")
    servers = copy_staff_resume(spark, source, out).select("server")
    q = spark.read.parquet(CopyTarget(out).quarantine).join(servers, "server", "left_semi")
    return A.quarantine_summary(q)


def column_drift(spark: SparkSession, source: str) -> DataFrame:
    return A.column_drift(read_catalog(spark, source))


def clustering_index(spark: SparkSession, source: str) -> DataFrame:
    return A.clustering_index(read_catalog(spark, source))


def load_waves(spark: SparkSession, source: str) -> DataFrame:
    return A.load_waves(read_catalog(spark, source))


def migration_units(spark: SparkSession, source: str) -> DataFrame:
    return A.migration_units(read_catalog(spark, source))


def consolidate_staff(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """One staff table of the whole fleet with new ids; each run writes a new folder below ``target``."""
    folder = f"{target or job_dir(spark, source, 'fleet_staff')}/{uuid4().hex}"
    return consolidate_people(staff(spark, source).raw, folder).select(
        "new_id", "server", "old_id", "last_update", "new_manager_id")

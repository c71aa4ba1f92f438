"""Migration jobs: copy the staff table, check keys, attach identities, log and report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import user_schema
from ..operators import catalog as C
from ..operators.convert import number_missing_ids
from ..plans import exports as E
from ..plans import identity as I
from ..plans import migrate as M
from ..plans import rules as R
from ..plans import stage as P
from ..plans import verify as V
from ..plans.log import append_log, log_rows
from ..sources import catalog as S
from ..sources.rows import as_fields, read_exports, read_staff
from ..sources.schemas import STAFF_SCHEMA
from ..workspace import job_dir
from .common import STAFF


def _copy(spark: SparkSession, source: str, cat: S.Catalog, target: str, resume: bool = True):
    raw = read_staff(spark, source)
    spec = R.table_spec(cat, *STAFF)
    report, log = M.copy_table(spark, raw, cat, spec, target, resume)
    return report, log, spec


def copy_staff(spark: SparkSession, source: str, target: str | None = None,
               resume: bool = False) -> DataFrame:
    """Copy hr.staff of every server; then check keys and record the next identity.

    Returns one report row per server: rows read, written, rejected, and over
    the large-object limit.
    """
    out = target or job_dir(spark, source, "staff_copy")
    cat = S.read_catalog(spark, source)
    report, _, spec = _copy(spark, source, cat, out, resume)
    M.post_load_checks(spark, cat, spec, out)
    M.record_identity(spark, cat, spec, out, read_staff(spark, source))
    return report


def copy_staff_resume(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Start, or restart after an interruption, the staff copy into ``target``.

    Servers already complete from the same files are skipped; partly written
    ones are redone and their partitions replaced, so the end state equals one
    uninterrupted run.
    """
    return copy_staff(spark, source, target or job_dir(spark, source, "staff_copy_resumable"), True)


def post_load_checks(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Keys checked on the rows the staff copy wrote (running the copy if needed)."""
    out = target or job_dir(spark, source, "staff_copy")
    cat = S.read_catalog(spark, source)
    report, _, spec = _copy(spark, source, cat, out)
    return M.post_load_checks(spark, cat, spec, out)


def migrate_identity(spark: SparkSession, source: str, log_dir: str | None = None) -> DataFrame:
    """Identity status per planned identity column; failures are appended to the log."""
    cat = S.read_catalog(spark, source)
    ident = I.migrate_identity(cat)
    append_log(I.identity_log(ident), (log_dir or job_dir(spark, source, "identity")) + "/log")
    return ident.select("server", "schema", "table_name", "column_name", "start", "status")


def count_failed_identities(spark: SparkSession, source: str, log_dir: str | None = None) -> int:
    """Attach identities, log failures, and return how many columns failed."""
    return migrate_identity(spark, source, log_dir).where(F.col("status") == "failed").count()


def partition_log(cat: S.Catalog) -> DataFrame:
    """One log row per partitioned base table whose method the target cannot take."""
    p = (cat.partitions.filter(user_schema("table_schema") & F.col("partition_name").isNotNull()
                               & ~F.coalesce(F.col("partition_method").isin(*R.SUPPORTED_METHODS),
                                             F.lit(False)))
         .groupBy("server", F.col("table_schema").alias("schema"), "table_name")
         .agg(F.array_join(F.array_sort(F.collect_set(F.coalesce("partition_method",
                                                                   F.lit("NULL")))), ", ")
              .alias("methods"))
         .join(C.tables(cat), ["server", "schema", "table_name"], "left_semi"))
    return p.select("server", F.lit("partition table").alias("operation"),
                    F.col("schema").alias("schema_name"), F.col("table_name").alias("object_name"),
                    F.concat_ws(": ", F.lit("copied unpartitioned"),
                                F.concat(F.lit("method "), F.col("methods"),
                                         F.lit(" is not supported"))).alias("error_message"),
                    F.lit(1).cast("bigint").alias("failed_count"),
                    F.concat(F.lit("PARTITION BY "), F.col("methods")).alias("failed_sql"))


LOG_COLUMNS = ["server", "operation", "schema_name", "object_name", "error_message", "failed_count"]


def copy_log(report: DataFrame) -> DataFrame:
    """One log row per server whose copy rejected rows."""
    return report.filter(F.col("rows_rejected") > 0).select(
        "server", F.lit("copy rows").alias("operation"), F.lit(STAFF[0]).alias("schema_name"),
        F.lit(STAFF[1]).alias("object_name"),
        F.lit("rows rejected: see quarantine of hr.staff").alias("error_message"),
        F.col("rows_rejected").alias("failed_count"),
        F.lit("cast, NOT NULL, CHECK, enum, set and partition rules of hr.staff").alias("failed_sql"))


def failed_steps(steps: DataFrame) -> DataFrame:
    """Log rows of a copy for servers that failed and checks that could not be evaluated."""
    return (steps.where(~F.col("error_message").startswith("rows rejected"))
            .withColumn("failed_sql", F.lit(None).cast("string")))


def migrate_log(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """One log row per failed step: identities, unsupported partitioning and rejected rows."""
    out = target or job_dir(spark, source, "staff_copy")
    cat = S.read_catalog(spark, source)
    report, steps, _ = _copy(spark, source, cat, out)
    log = reduce(DataFrame.unionByName, [I.identity_log(I.migrate_identity(cat)), partition_log(cat),
                                         copy_log(report), failed_steps(steps)])
    append_log(log, job_dir(spark, source, "migration") + "/log")
    return log.select(*LOG_COLUMNS)


def migrate_fleet(spark: SparkSession, source: str, target: str | None = None,
                  snapshot_dir: str | None = None) -> DataFrame:
    """Run the whole migration for every server and report per server.

    Steps, in order: snapshot the catalog (into ``snapshot_dir``, by default
    under the target), build the catalog tables, stage the plan, copy
    hr.staff, check keys after loading, attach identities and collect the
    log.  Later steps read the snapshot, not the sources.  A rerun resumes the
    copy.  The per-server report is written as a table.
    """
    root = target or job_dir(spark, source, "fleet")
    snap = snapshot_dir or f"{root}/catalog"
    failures = S.snapshot_catalog(spark, source, snap)
    cat = S.read_snapshot(spark, snap, tuple(name for name, _ in failures))
    append_log(log_rows(spark, [("*", "snapshot catalog", None, t, e, 1) for t, e in failures]), f"{root}/log")
    from .catalog_jobs import write_catalog_tables
    write_catalog_tables(cat, f"{root}/catalog_tables")
    P.write_plan(cat, f"{root}/plan")
    copy_dir = f"{root}/staff_copy"
    report, steps, spec = _copy(spark, source, cat, copy_dir)
    checks = M.post_load_checks(spark, cat, spec, copy_dir)
    M.record_identity(spark, cat, spec, copy_dir, read_staff(spark, source))
    ident = I.migrate_identity(cat)
    log = reduce(DataFrame.unionByName,
                 [I.identity_log(ident), partition_log(cat), copy_log(report), failed_steps(steps)])
    append_log(log, f"{root}/log")

    def per_server(df: DataFrame, name: str, value=None) -> DataFrame:
        agg = F.count(F.lit(1)) if value is None else F.sum(value)
        return df.groupBy("server").agg(agg.cast("bigint").alias(name))

    out = C.schemas(cat).select("server").distinct()
    for df, name, value in (
            (C.tables(cat), "tables_planned", None),
            (report, "rows_written", F.col("rows_written")),
            (report, "rows_rejected", F.col("rows_rejected")),
            (checks, "key_violations", F.col("violating_rows")),
            (ident.filter(F.col("status") == "failed"), "identity_failures", None),
            (log, "log_rows", None)):
        out = out.join(per_server(df, name, value), "server", "left")
    cols = ["tables_planned", "rows_written", "rows_rejected", "key_violations",
            "identity_failures", "log_rows"]
    result = out.select("server", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])
    result.write.mode("overwrite").parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report")


def exported_rows(spark: SparkSession, source: str, cat: S.Catalog) -> DataFrame:
    """Rows of every exported table as texts; missing staff ids are numbered in the order of their export."""
    staff = number_missing_ids(read_staff(spark, source), R.identity_start(cat, *STAFF))
    staff = staff.withColumn("numbered", ~F.col("had_id") & F.col("id").isNotNull()).drop("had_id")
    return read_exports(spark, source).withColumn("numbered", F.lit(False)).unionByName(as_fields(staff, cat.columns))


def log_copy(report: DataFrame, log: str) -> None:
    """Append failed tables, rejected rows and notes of a copy to the log."""
    append_log(report.where((F.col("rows_rejected") > 0) | F.col("error").isNotNull()).select(
        "server", F.lit("copy rows").alias("operation"), F.col("schema").alias("schema_name"),
        F.col("table_name").alias("object_name"), F.coalesce("error", F.lit("rows rejected")).alias("error_message"),
        F.col("rows_rejected").alias("failed_count")), log)


def copy_tables(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Copy every table flagged for migration by the plan, which is stored first and not edited.

    Returns one row per flagged table with its counts and a status: copied,
    copied with rejects, failed, or no rows; the first two also say if checks
    could not be evaluated or the table is not partitioned as on its server.
    Failed tables, rejected rows and such notes are appended to the log.
    """
    root = target or job_dir(spark, source, "tables_copy")
    cat = S.read_catalog(spark, source)
    P.write_plan(cat, f"{root}/plan")
    report = E.copy_planned(exported_rows(spark, source, cat), f"{root}/plan", root)
    log_copy(report, f"{root}/log")
    return (C.tables(cat).distinct().join(report, E.TABLE, "left").withColumn("status", E.copy_status())
            .select(*E.TABLE, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in E.COUNTS], "status"))


def copy_edited_plan(spark: SparkSession, source: str, target: str | None = None, edit=P.customary_edits) -> DataFrame:
    """Store the plan, edit it, and copy all tables as the edited plan says.

    ``edit`` takes the session and the plan's folder and changes the stored tables, by
    default as ``customary_edits``.  Returns one row for each partition that received rows,
    with the written columns.
    """
    root = target or job_dir(spark, source, "edited_copy")
    cat = S.read_catalog(spark, source)
    P.write_plan(cat, f"{root}/plan")
    edit(spark, f"{root}/plan")
    log_copy(E.copy_planned(exported_rows(spark, source, cat), f"{root}/plan", root), f"{root}/log")
    return E.written_partitions(spark, root)


def verify_copy(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Compare the tables that ``copy_tables`` wrote with the exports, as the target stands now.

    Returns one row per table.  If nothing was copied there yet, the copy runs first.
    """
    root = target or job_dir(spark, source, "tables_copy")
    if E.read_index(spark, root).limit(1).count() == 0:
        copy_tables(spark, source, root)
    cat = S.read_catalog(spark, source)
    found = V.verify_copy(exported_rows(spark, source, cat), f"{root}/plan", root)
    return C.tables(cat).distinct().join(found, E.TABLE, "left").select(
        *E.TABLE, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in V.RESULT])


def copy_staff_stream(spark: SparkSession, source: str, target: str | None = None,
                      export_path: str | None = None, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Copy staff export files as a stream until all present files are processed.

    Returns the per-server report over everything the stream has written.
    """
    from ..streaming.copy_stream import start_copy_stream, stream_report
    root = target or job_dir(spark, source, "staff_stream")
    cat = S.read_catalog(spark, source)
    spec = R.table_spec(cat, *STAFF)
    path = export_path or f"{source.rstrip('/')}/staff_rows*.parquet"
    q = start_copy_stream(spark, path, STAFF_SCHEMA, cat, spec, f"{root}/out",
                          f"{root}/checkpoint", max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return stream_report(spark, f"{root}/out")


def copy_progress(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Per server and partition, rows the staff copy wrote and rejected (running it if needed)."""
    out = target or job_dir(spark, source, "staff_copy")
    servers = copy_staff_resume(spark, source, out).select("server")
    return M.copy_progress(spark, out).join(servers, "server", "left_semi")

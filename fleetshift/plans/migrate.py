"""Move a table's rows to the target: number, cast, validate, route, write, report.

``copy_table`` runs one table for every server at once:

1. missing ids are numbered per server from the catalog start
   (``number_missing_ids``),
2. values are cast to the planned types (``cast_columns``),
3. each row is checked against its server's rules, joined as one small
   row per server: NOT NULL columns, declared checks, enum and set members,
   and the partition scheme, which also routes the row,
4. the classified rows are checkpointed once, then accepted rows are written
   partitioned by server, partition and subpartition, rejected rows go to a
   quarantine table with all their reasons, and a per-server report is
   written,
5. servers are marked complete only after all three writes have committed.

A resumed run skips servers that are complete from the same files and redoes
the others; every write replaces only the partitions of the servers it writes,
and numbering depends only on the input, so an interrupted run that is resumed
equals one clean run.  If a batch of servers fails, its halves are copied apart,
so one failing server does not stop the others; it is logged and reported with
no rows written.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import layout as L
from ..operators import validate as V
from ..operators.convert import cast_columns, number_missing_ids
from ..sources.catalog import Catalog
from ..workspace import checked_broadcast, cut_lineage, read_existing, replace_servers, run_concurrently
from . import rules as R
from .log import LOG_SCHEMA, append_log, log_rows

REPORT_COLUMNS = ["server", "rows_read", "rows_written", "rows_rejected", "rows_over_blob_limit"]


@dataclass
class CopyTarget:
    """Folders of one copied table: rows, quarantine, report, completion marks and log."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name in ("rows", "quarantine", "report", "complete", "log", "review", "identity"):
            return f"{self.root.rstrip('/')}/{name}"
        raise AttributeError(name)


def server_rules(cat: Catalog, schema: str, table: str, spec: R.TableSpec) -> DataFrame:
    """One row per server with every rule of the table, for a broadcast join."""
    nn = (R.not_null_columns(cat, schema, table).groupBy("server")
          .agg(F.collect_set(F.lower("column_name")).alias("_nn")))
    checks = (R.check_rules(cat, schema, table).groupBy("server")
              .agg(F.collect_list(F.struct("constraint_name", "clause")).alias("_checks")))
    out = nn.join(checks, "server", "full")
    for c in spec.columns:
        if c.data_type in ("enum", "set"):
            m = R.member_rules(cat, schema, table, c.name).groupBy("server") \
                .agg(F.first("members").alias(f"_m_{c.name}"))
            out = out.join(m, "server", "full")
    return out.join(R.server_schemes(cat, schema, table).withColumnRenamed("scheme", "_scheme"),
                    "server", "full")


def classify(raw: DataFrame, cat: Catalog, spec: R.TableSpec, schema: str, table: str,
             starts: DataFrame | None = None) -> tuple[DataFrame, dict[str, str]]:
    """Number, cast, validate and route every row; add ``reasons`` and ``accepted``.

    Missing ids are numbered from ``starts`` (server, start), by default the
    catalog's next auto-increment value + 1 of each server.

    Returns the classified rows (cast columns, partition names, the original
    row as ``_raw``, ``reasons``) and the check clauses Spark could not
    evaluate, with their errors.
    """
    if starts is None:
        starts = R.identity_start(cat, schema, table)
    numbered = number_missing_ids(raw, starts)
    keyed = numbered.withColumn("_raw", F.struct(*[F.col(c) for c in raw.columns]))
    extra = [c for c in ("extracted_at",) if c in raw.columns
             and c.lower() not in {x.name.lower() for x in spec.columns}]
    cast = cast_columns(keyed, spec, keep=("server", "_raw", "had_id"), extra=tuple(extra))
    rules = checked_broadcast(server_rules(cat, schema, table, spec))
    joined = cast.join(rules, "server", "left")
    clauses = V.distinct_clauses(R.check_rules(cat, schema, table))
    ok, bad = V.analyzable_clauses(cast, clauses)
    routed = L.route(joined, F.col("_scheme"), spec)
    empty = F.array().cast("array<string>")
    # The rule is only looked up where a value is NULL, which is rare.
    nn = [F.when(F.col(c.name).isNull() & F.coalesce(F.array_contains("_nn", c.name.lower()), F.lit(False)),
                 F.lit(f"not_null:{c.name}")) for c in spec.columns]
    members = [F.when(V.member_violation(F.col(c.name), F.col(f"_m_{c.name}"), c.data_type == "set"),
                      F.lit(f"{c.data_type}:{c.name}")) for c in spec.columns
               if c.data_type in ("enum", "set")]
    reasons = F.concat(
        F.transform("cast_errors", lambda c: F.concat(F.lit("cast:"), c)),
        F.array_compact(F.array(*nn, *members)) if nn or members else empty,
        F.transform(V.violated_checks(ok), lambda n: F.concat(F.lit("check:"), n)),
        F.when(F.col("route_rejected"), F.array(F.lit("partition:none"))).otherwise(empty))
    out = (routed.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)
           # only quarantined rows need their original values; accepted rows drop them
           # so the checkpoint of the classified rows stays about the size of the input
           .withColumn("_raw", F.when(~F.col("accepted"), F.col("_raw"))))
    keep = ["server", *spec.names(), *extra, "had_id", "partition_name", "subpartition_name",
            "_raw", "reasons", "accepted"]
    return out.select(*keep), bad


def _write_servers(classified: DataFrame, target: CopyTarget, spec: R.TableSpec,
                   extra: list[str], prefix: tuple[str, ...] = ()) -> None:
    """Write accepted rows, quarantined rows and the report of the classified servers.

    ``prefix`` names leading partition columns (such as a micro-batch id)
    that the classified rows carry.
    """
    pre = list(prefix)
    rows = classified.filter("accepted").select(
        *spec.names(), *extra, *pre, "server", "partition_name", "subpartition_name")

    def write_rows():
        (rows.hint("rebalance", *pre, "server", "partition_name", "subpartition_name")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*pre, "server", "partition_name", "subpartition_name").parquet(target.rows))
    raw_cols = [f"_raw.{c}" for c in classified.schema["_raw"].dataType.names if c != "server"]

    def write_quarantine():
        (classified.filter(~F.col("accepted")).select(*pre, "server", *raw_cols, "reasons")
         .hint("rebalance", *pre, "server").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*pre, "server")
         .parquet(target.quarantine))
    blobs = [c.name for c in spec.columns if c.spark_type == "binary"]
    size = F.greatest(*[F.octet_length(F.col(b)) for b in blobs]) if len(blobs) > 1 else (
        F.octet_length(F.col(blobs[0])) if blobs else F.lit(None).cast("int"))
    report = classified.groupBy(*pre, "server").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.sum(F.when(F.col("accepted"), 1).otherwise(0)).alias("rows_written"),
        F.sum(F.when(~F.col("accepted"), 1).otherwise(0)).alias("rows_rejected"),
        F.sum(F.when(size > V.MAX_BLOB_SIZE, 1).otherwise(0)).alias("rows_over_blob_limit"))

    def write_report():
        # One small file for each server: many tasks write them, however few rows there are.
        tasks = int(classified.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        (report.select(*pre, "server", *[F.col(c).cast("bigint") for c in REPORT_COLUMNS[1:]])
         .repartition(tasks).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*pre, "server").parquet(target.report))
    run_concurrently([write_rows, write_quarantine, write_report])


COMPLETE_SCHEMA = ("server string, accepted boolean, partition_name string, subpartition_name string, "
                   "rows bigint, input string")


def input_state(raw: DataFrame) -> str:
    """Digest of the paths, sizes and times of the files that ``raw`` reads."""
    files = raw.select("_metadata.file_path", "_metadata.file_size",
                       "_metadata.file_modification_time").distinct()
    return str(files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0])


def start_anew(spark: SparkSession, target: CopyTarget) -> None:
    """Empty the copy's tables, so that no row of an earlier input stays."""
    for path in (target.rows, target.quarantine, target.report):
        if read_existing(spark, path, "server string") is not None:
            (spark.createDataFrame([], "server string, empty int").write.mode("overwrite")
             .option("partitionOverwriteMode", "static").partitionBy("server").parquet(path))
    spark.createDataFrame([], COMPLETE_SCHEMA).write.mode("overwrite").parquet(target.complete)


def copy_table(spark: SparkSession, raw: DataFrame, cat: Catalog, spec: R.TableSpec,
               target: str, resume: bool = False) -> tuple[DataFrame, DataFrame]:
    """Copy ``raw`` (rows of ``spec``'s table from every server) into ``target``.

    The copy starts anew, unless it is to ``resume``: then servers that an
    earlier run completed from the same, unchanged files are skipped.
    Returns the report of every server of ``raw`` and the log rows of this
    run (also appended to the persistent log).
    """
    t = CopyTarget(target)
    schema, table = spec.schema, spec.table
    state, failed = input_state(raw), []
    done = read_existing(spark, t.complete, COMPLETE_SCHEMA) if resume else None
    if done is None or done.where(F.col("input") != state).limit(1).count():
        start_anew(spark, t)
        pending = raw
    else:
        pending = raw.join(cut_lineage(done.select("server").distinct()), "server", "left_anti")
    log_parts: list[DataFrame] = []
    extra = [c for c in ("extracted_at",) if c in raw.columns
             and c.lower() not in {x.name.lower() for x in spec.columns}]

    def run(rows: DataFrame) -> None:
        classified, bad = classify(rows, cat, spec, schema, table)
        classified = cut_lineage(classified)
        _write_servers(classified, t, spec, extra)
        # completion record: rows per server, outcome, partition and subpartition;
        # written only after all outputs of these servers have committed
        done = classified.groupBy("server", "accepted", "partition_name", "subpartition_name") \
            .agg(F.count(F.lit(1)).alias("rows")).withColumn("input", F.lit(state))
        done.write.mode("append").parquet(t.complete)
        if bad:
            log_parts.append(log_rows(spark, [("*", "check constraint", schema, table,
                                               f"not evaluated: {cl}: {err}", 1)
                                              for cl, err in bad.items()]))

    def isolate(servers: list[str], error: Exception) -> None:
        """Copy the halves of a failed batch apart, down to the failing servers."""
        if len(servers) == 1:
            failed.append(servers[0])
            log_parts.append(log_rows(spark, [(servers[0], "copy rows", schema, table,
                                               f"copy failed: {error}", 1)]))
            return
        half = len(servers) // 2
        for part in (servers[:half], servers[half:]):
            try:
                run(pending.filter(F.col("server").isin(*part)))
            except Exception as exc:
                isolate(part, exc)

    try:
        run(pending)
    except Exception as exc:
        isolate(sorted(r["server"] for r in pending.select("server").distinct().collect()), exc)

    columns = ", ".join(["server string", *(f"{c} bigint" for c in REPORT_COLUMNS[1:])])
    report = read_existing(spark, t.report, columns)
    if report is None:  # every server failed
        report = spark.createDataFrame([], columns)
    report = report.join(raw.select("server").distinct(), "server", "left_semi")
    rejected = report.filter(F.col("rows_rejected") > 0).select(
        "server", F.lit("copy rows").alias("operation"), F.lit(schema).alias("schema_name"),
        F.lit(table).alias("object_name"),
        F.concat(F.lit("rows rejected: see quarantine of "), F.lit(f"{schema}.{table}"))
        .alias("error_message"), F.col("rows_rejected").alias("failed_count"))
    log = reduce(DataFrame.unionByName, log_parts, rejected)
    append_log(log, t.log)
    report = report.select(*REPORT_COLUMNS)
    if failed:  # nothing of these servers was written
        unread = raw.filter(F.col("server").isin(*failed)).groupBy("server").agg(
            F.count(F.lit(1)).alias("rows_read"))
        report = report.filter(~F.col("server").isin(*failed)).unionByName(
            unread.select("*", *[F.lit(0).cast("bigint").alias(c) for c in REPORT_COLUMNS[2:]]))
    return report, log


def read_copied(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(CopyTarget(target).rows)


def post_load_checks(spark: SparkSession, cat: Catalog, spec: R.TableSpec, target: str
                     ) -> DataFrame:
    """Primary, unique and foreign keys checked on the written rows; rows are kept.

    Violating rows are written to a review table with the constraint name.
    Returns one row per key of every server: server, constraint_name,
    constraint_type and violating_rows.
    """
    t = CopyTarget(target)
    written = read_copied(spark, target)
    keys = R.key_rules(cat, spec.schema, spec.table)
    fks = R.foreign_key_rules(cat, spec.schema, spec.table)
    broken = cut_lineage(V.broken_keys(written, keys, spec))
    missing = cut_lineage(V.missing_parents(written, fks, spec))
    uq = V.check_unique(written, keys, spec, broken).join(
        keys.select("server", "constraint_name", "is_primary").distinct(),
        ["server", "constraint_name"]).select(
        "server", "constraint_name",
        F.when(F.col("is_primary"), F.lit("PRIMARY KEY")).otherwise(F.lit("UNIQUE"))
        .alias("constraint_type"), "violating_rows")
    fk = V.check_foreign_keys(written, fks, spec, missing=missing).select(
        "server", "constraint_name", F.lit("FOREIGN KEY").alias("constraint_type"),
        F.col("orphan_rows").alias("violating_rows"))
    review = V.violating_rows(written, spec, keys, broken, fks, missing)
    replace_servers(review, t.review, written.select("server").distinct())
    return uq.unionByName(fk)


def record_identity(spark: SparkSession, cat: Catalog, spec: R.TableSpec, target: str,
                    raw: DataFrame, id_col: str = "id") -> DataFrame:
    """Next identity value per server, after the supplied ids and all numbers given to ``raw``.

    Numbers of rejected rows count too and are not given out again.

    Later inserts on the target continue from this value.
    """
    t = CopyTarget(target)
    written = read_copied(spark, target)
    starts = R.identity_start(cat, spec.schema, spec.table)
    nxt = (written.groupBy("server").agg(F.max(id_col).alias("max_id"))
           .join(starts, "server", "full")
           .join(raw.where(F.col(id_col).isNull()).groupBy("server").agg(F.count(F.lit(1)).alias("given")),
                 "server", "left")
           .select("server", F.greatest(F.col("max_id") + 1,
                                        F.col("start") + F.coalesce("given", F.lit(0))).cast("bigint")
                   .alias("next_value")))
    nxt.write.mode("overwrite").parquet(t.identity)
    return spark.read.parquet(t.identity)


def empty_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LOG_SCHEMA)


def copy_progress(spark: SparkSession, target: str) -> DataFrame:
    """Rows written and rejected per server, partition and subpartition, from the
    completion records of the copy into ``target`` (complete servers only)."""
    done = spark.read.parquet(CopyTarget(target).complete)
    return done.groupBy("server", "partition_name", "subpartition_name").agg(
        F.sum(F.when(F.col("accepted"), F.col("rows")).otherwise(0)).cast("bigint")
        .alias("rows_written"),
        F.sum(F.when(~F.col("accepted"), F.col("rows")).otherwise(0)).cast("bigint")
        .alias("rows_rejected"))

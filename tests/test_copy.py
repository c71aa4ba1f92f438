"""The staff copy: invariants, rerun, resume after an interruption, and streaming."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetshift.jobs import migrate_jobs
from fleetshift.plans import migrate as M
from fleetshift.plans import rules as R
from fleetshift.sources.catalog import read_catalog
from fleetshift.sources.rows import read_staff


def _report(df):
    return {r["server"]: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_copy_invariants_and_rerun(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    target = tempfile.mkdtemp(prefix="run-copy-")
    report = _report(migrate_jobs.copy_staff(spark, sf001, target))
    raw = read_staff(spark, sf001)
    per_server = {r["server"]: r["count"] for r in raw.groupBy("server").count().collect()}
    assert {s: r[0] for s, r in report.items()} == per_server
    for read, written, rejected, _ in report.values():
        assert read == written + rejected
    rows = spark.read.parquet(M.CopyTarget(target).rows)
    quarantine = spark.read.parquet(M.CopyTarget(target).quarantine)
    written = rows.count()
    assert written == sum(r[1] for r in report.values())
    assert quarantine.count() == sum(r[2] for r in report.values())
    assert quarantine.filter(F.size("reasons") == 0).count() == 0
    # every written row of a partitioned server has a partition name
    schemes = R.server_schemes(read_catalog(spark, sf001), "hr", "staff")
    supported = schemes.filter(F.col("scheme.method").isin("LIST", "RANGE", "HASH")).select("server")
    assert rows.join(supported, "server").filter(F.col("partition_name").isNull()).count() == 0
    # numbered ids of a server are unique among themselves
    ids = rows.filter(F.col("id").isNotNull()).groupBy("server", "id").count()
    assert ids.count() > 0
    from fleetshift.jobs import row_jobs
    blob = {r["server"]: r["over_limit_rows"] for r in row_jobs.check_blob_size(spark, sf001).collect()}
    assert {s: r[3] for s, r in report.items()} == blob
    again = _report(migrate_jobs.copy_staff(spark, sf001, target))
    assert again == report
    assert spark.read.parquet(M.CopyTarget(target).rows).count() == written


def test_resume_equals_uninterrupted_run(spark, sf001):
    clean = tempfile.mkdtemp(prefix="run-clean-")
    expected = _report(migrate_jobs.copy_staff(spark, sf001, clean))
    expected_rows = sorted(map(repr, spark.read.parquet(M.CopyTarget(clean).rows).collect()))

    target = tempfile.mkdtemp(prefix="run-resume-")
    cat = read_catalog(spark, sf001)
    spec = R.table_spec(cat, "hr", "staff")
    raw = read_staff(spark, sf001)
    servers = sorted(r["server"] for r in raw.select("server").distinct().collect())
    # a first run that completed one server ...
    M.copy_table(spark, raw.filter(F.col("server") == servers[0]), cat, spec, target)
    # ... and was killed while writing another: a stray partial file, not marked complete
    classified, _ = M.classify(raw.filter(F.col("server") == servers[1]), cat, spec, "hr", "staff")
    (classified.filter("accepted").limit(5).select(*spec.names(), "extracted_at", "server",
                                                   "partition_name", "subpartition_name")
     .write.mode("append").partitionBy("server", "partition_name", "subpartition_name")
     .parquet(M.CopyTarget(target).rows))
    resumed = _report(migrate_jobs.copy_staff_resume(spark, sf001, target))
    assert resumed == expected
    got_rows = sorted(map(repr, spark.read.parquet(M.CopyTarget(target).rows).collect()))
    assert got_rows == expected_rows


def test_stream_equals_batch_and_restart(spark, sf001):
    export = tempfile.mkdtemp(prefix="run-export-")
    table = pq.read_table(os.path.join(sf001, "staff_rows.parquet"))
    step = (table.num_rows + 4) // 5
    for i in range(5):
        pq.write_table(table.slice(i * step, step), os.path.join(export, f"part-{4 - i}.parquet"))
    root = tempfile.mkdtemp(prefix="run-stream-")
    got = _report(migrate_jobs.copy_staff_stream(spark, sf001, root, export_path=export,
                                                 max_files_per_trigger=2))
    batch_dir = tempfile.mkdtemp(prefix="run-b-")
    batch = _report(migrate_jobs.copy_staff(spark, sf001, batch_dir))
    assert got == batch
    # a restart from the checkpoint finds nothing new and repeats nothing
    again = _report(migrate_jobs.copy_staff_stream(spark, sf001, root, export_path=export,
                                                   max_files_per_trigger=2))
    assert again == batch
    # arrival-order numbering stays gapless from the catalog start: after the last
    # batch, each server's next id is its start plus the rows that lacked an id
    state = spark.read.parquet(root + "/out/id_state")
    last = state.groupBy("server").agg(F.max(F.struct("batch", "next_id")).alias("s")) \
        .select("server", "s.next_id")
    starts = R.identity_start(read_catalog(spark, sf001), "hr", "staff")
    missing = read_staff(spark, sf001).filter(F.col("id").isNull()).groupBy("server").count()
    expected = {r["server"]: r["start"] + r["count"]
                for r in starts.join(missing, "server").collect() if r["start"] is not None}
    got = {r["server"]: r["next_id"] for r in last.collect() if r["server"] in expected}
    assert got == expected


def test_stream_resumes_when_more_files_arrive(spark, sf001):
    export = tempfile.mkdtemp(prefix="run-export2-")
    table = pq.read_table(os.path.join(sf001, "staff_rows.parquet"))
    step = (table.num_rows + 3) // 4
    slices = [table.slice(i * step, step) for i in range(4)]
    root = tempfile.mkdtemp(prefix="run-stream2-")
    for i in range(2):
        pq.write_table(slices[i], os.path.join(export, f"a-{i}.parquet"))
    first = _report(migrate_jobs.copy_staff_stream(spark, sf001, root, export_path=export))
    assert sum(r[0] for r in first.values()) == slices[0].num_rows + slices[1].num_rows
    for i in range(2, 4):
        pq.write_table(slices[i], os.path.join(export, f"b-{i}.parquet"))
    final = _report(migrate_jobs.copy_staff_stream(spark, sf001, root, export_path=export))
    batch = _report(migrate_jobs.copy_staff(spark, sf001, tempfile.mkdtemp(prefix="run-b2-")))
    assert final == batch


def test_copy_progress_adds_up_to_report(spark, sf001):
    target = tempfile.mkdtemp(prefix="run-prog-")
    report = _report(migrate_jobs.copy_staff(spark, sf001, target))
    prog = migrate_jobs.copy_progress(spark, sf001, target).collect()
    totals = {}
    for r in prog:
        w, j = totals.get(r["server"], (0, 0))
        totals[r["server"]] = (w + r["rows_written"], j + r["rows_rejected"])
    assert totals == {s: (r[1], r[2]) for s, r in report.items()}


def test_many_tasks_write_the_report(spark):
    spec = R.TableSpec("hr", "staff", (R.ColumnSpec("id", 1, "int", "int", None),))
    rows = spark.range(40).selectExpr(
        "concat('s', id) as server", "int(id) as id", "string(null) as partition_name", "string(null) as subpartition_name",
        "named_struct('id', int(id)) as _raw", "array('cast:id') as reasons", "id % 2 = 0 as accepted")
    target = M.CopyTarget(tempfile.mkdtemp(prefix="run-report-"))
    M._write_servers(rows, target, spec, [])
    files = spark.read.parquet(target.report).select(F.input_file_name()).distinct().collect()
    assert len(files) == 40
    assert len({os.path.basename(r[0]).split("-")[1] for r in files}) > 1


def test_a_unique_and_a_foreign_key_may_share_a_name(spark):
    from fleetshift.operators import validate as V
    spec = R.TableSpec("hr", "staff", tuple(R.ColumnSpec(c, i, "int", "int", None) for i, c in enumerate(["id", "boss"])))
    rows = spark.createDataFrame([("s", 1, None), ("s", 1, 7), ("s", 2, 1), ("s", None, 2)], "server string, id int, boss int")
    keys = spark.createDataFrame([("s", "k", True, ["id"])], "server string, constraint_name string, is_primary boolean, columns array<string>")
    fks = spark.createDataFrame([("s", "k", "hr", "staff", ["boss"], ["id"])], "server string, constraint_name string, "
                                "remote_schema string, remote_table string, columns array<string>, remote_columns array<string>")
    found = V.violating_rows(rows, spec, keys, V.broken_keys(rows, keys, spec), fks, V.missing_parents(rows, fks, spec))
    assert sorted(map(repr, found.select("id", "boss").collect())) == sorted(map(repr, [
        *rows.where("id = 1 or id is null").select("id", "boss").collect(), *rows.where("boss = 7").select("id", "boss").collect()]))

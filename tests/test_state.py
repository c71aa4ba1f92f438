"""Jobs that write tables: replaced inputs, refreshed servers, and single failing parts."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetshift.jobs import catalog_jobs, migrate_jobs, row_jobs
from fleetshift.sources.catalog import Catalog
from fleetshift.workspace import rows_with_keys, work_root


@pytest.fixture()
def source(sf001):
    """A scratch copy of the source folder that the test may change."""
    folder = tempfile.mkdtemp(prefix="run-state-")
    for path in glob.glob(os.path.join(os.path.dirname(sf001), "sf0.001", "s*_*.parquet")):
        shutil.copyfile(path, os.path.join(folder, os.path.basename(path)))
    return folder


def edit(folder, name, change):
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(change(pq.read_table(path)), path)


def test_a_replaced_export_is_copied_anew_also_from_a_uri(spark, source):
    target = tempfile.mkdtemp(prefix="run-target-")
    before = migrate_jobs.copy_staff(spark, "file://" + source, target).agg(F.sum("rows_read")).first()[0]
    edit(source, "staff_rows", lambda t: t.slice(0, t.num_rows // 2))
    for job in (migrate_jobs.copy_staff_resume, migrate_jobs.copy_staff):
        report = job(spark, "file://" + source, target).collect()
        assert sum(r["rows_read"] for r in report) == before // 2
        written = spark.read.parquet(target + "/rows").count()
        assert written == sum(r["rows_written"] for r in report)


def test_a_failing_check_costs_only_its_own_server(spark, source):
    def break_one(table):
        rows = table.to_pylist()
        own = next(r for r in rows if r["constraint_schema"] == "hr" and r["table_name"] == "staff")
        rows.append(own | {"constraint_type": "CHECK", "constraint_name": "broken",
                           "check_clause": "raise_error('made up for the test') is null"})
        break_one.server = own["server"]
        return pa.Table.from_pylist(rows, table.schema)

    edit(source, "src_constraints", break_one)
    target = tempfile.mkdtemp(prefix="run-target-")
    report = {r["server"]: r for r in migrate_jobs.copy_staff(spark, source, target).collect()}
    staff = spark.read.parquet(source + "/staff_rows.parquet")
    assert set(report) == {r[0] for r in staff.select("server").distinct().collect()}
    assert [s for s, r in report.items() if not r["rows_written"]] == [break_one.server]
    log = spark.read.parquet(target + "/log").where("error_message like 'copy failed%'").collect()
    assert [r["server"] for r in log] == [break_one.server]


def test_a_server_that_loses_its_rows_loses_them_everywhere(spark, source):
    snapshot, tables = (tempfile.mkdtemp(prefix="run-state-") for _ in range(2))

    def triggers():
        rows = catalog_jobs.snapshot_catalog(spark, source, snapshot).where("catalog_table = 'src_triggers'")
        built = catalog_jobs.build_catalog(spark, source, tables, snapshot).where("catalog_view = 'triggers'")
        return {r["server"] for r in rows.collect()}, {r["server"] for r in built.collect()}

    raw, built = triggers()
    gone = min(built)
    edit(source, "src_triggers", lambda t: t.filter(pa.compute.not_equal(t["server"], gone)))
    assert triggers() == (raw - {gone}, built - {gone})
    edit(source, "src_triggers", lambda t: t.slice(0, 0))
    assert triggers() == (set(), set())


def test_migration_goes_on_without_a_malformed_catalog_table(spark, source):
    edit(source, "src_triggers", lambda t: t.drop_columns(["trigger_name"]))
    target = tempfile.mkdtemp(prefix="run-target-")
    assert sum(r["rows_written"] for r in migrate_jobs.migrate_fleet(spark, source, target).collect()) > 0
    log = spark.read.parquet(target + "/log").where("operation = 'snapshot catalog'").collect()
    assert [r["object_name"] for r in log] == ["src_triggers"]


def test_key_checks_read_only_key_columns(spark, sf001):
    for job in (row_jobs.check_unique, row_jobs.check_foreign_keys):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "photo" not in plan


def test_load_waves_hold_an_hour_and_follow_references(spark, sf001):
    from fleetshift.jobs import audit_jobs
    from fleetshift.operators.audit import load_waves
    from fleetshift.sources.catalog import read_catalog
    rows = load_waves(read_catalog(spark, sf001), wave_bytes=1_000_000).collect()
    levels = {(r["server"], r["schema"], r["table_name"]): r["level"]
              for r in audit_jobs.fk_load_order(spark, sf001).collect()}
    assert {(r["server"], r["schema"], r["table_name"]): r["level"] for r in rows} == levels
    servers = {}
    for r in rows:
        servers.setdefault(r["server"], []).append(r)
    for own in servers.values():
        own.sort(key=lambda r: (r["level"] is None, r["level"], -r["bytes"], r["schema"], r["table_name"])
                 if r["level"] is not None else (True, 0, -r["bytes"], r["schema"], r["table_name"]))
        wave, last, total = 0, None, 0
        for r in own:
            total = 0 if last is None or r["level"] != last[0] else total
            slot = (r["level"], total // 1_000_000)
            wave += slot != last
            assert r["wave"] == wave
            last, total = slot, total + r["bytes"]


def test_rows_with_keys_moves_only_rows_that_may_match(spark):
    rows = spark.range(1000).selectExpr("if(id % 10 = 0, NULL, id % 100) id", "array(cast(id % 3 AS string)) part", "id AS n")
    keys = rows.where("n < 50").select("id", "part")
    expected = {r["n"] for r in rows.collect() if r["id"] is not None and any(
        (k % 100, str(k % 3)) == (r["id"], r["part"][0]) for k in range(50))}
    for limits in ((100, 100), (10, 100), (10, 10)):
        found = rows_with_keys(rows, keys, ["id", "part"], *limits)
        assert sorted(r["n"] for r in found.collect()) == sorted(expected)
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert ("strategy=broadcast" in plan) == (limits != (10, 10))


def test_reading_the_folders_of_many_servers_takes_few_tasks(spark):
    work_root(spark)
    few = 4 * spark.sparkContext.defaultParallelism
    target = tempfile.mkdtemp(prefix="run-state-") + "/table"
    rows = spark.range(2 * few + 40).withColumn("server", F.concat(F.lit("s"), "id"))
    rows.coalesce(4).write.partitionBy("server").parquet(target)
    spark.sparkContext.setJobGroup("listing", "list the folders")
    found = spark.read.schema("id long, server string").parquet(target)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    tasks = [tracker.getStageInfo(stage).numTasks for job in tracker.getJobIdsForGroup("listing")
             for stage in tracker.getJobInfo(job).stageIds]
    assert tasks and max(tasks) <= few
    assert found.count() == 2 * few + 40

"""Audit reports against the same reports written as SQL, and graph cases."""

from __future__ import annotations

import pytest

from fleetshift.jobs import audit_jobs, row_jobs
from fleetshift.operators import audit as A
from fleetshift.operators.consolidate import CONSOLIDATE_STAFF_SQL

from .oracle import assert_same

CASES = {
    "enum_members": (audit_jobs.enum_members, A.ENUM_MEMBERS_SQL),
    "charset_audit": (audit_jobs.charset_audit, A.CHARSET_AUDIT_SQL),
    "name_collisions": (audit_jobs.name_collisions, A.NAME_COLLISIONS_SQL),
    "dropped_routines": (audit_jobs.dropped_routines, A.DROPPED_ROUTINES_SQL),
    "unsupported_partitioning": (audit_jobs.unsupported_partitioning, A.UNSUPPORTED_PARTITIONING_SQL),
    "schema_drift": (audit_jobs.schema_drift, A.SCHEMA_DRIFT_SQL),
    "largest_tables": (audit_jobs.largest_tables, A.LARGEST_TABLES_SQL),
    "storage_rollup": (audit_jobs.storage_rollup, A.STORAGE_ROLLUP_SQL),
    "fleet_type_census": (audit_jobs.fleet_type_census, audit_jobs.fleet_type_census_sql()),
    "late_changes": (audit_jobs.late_changes, A.LATE_CHANGES_SQL),
    "exact_repeats": (audit_jobs.exact_repeats, A.EXACT_REPEATS_SQL),
    "case_collisions": (audit_jobs.case_collisions, A.CASE_COLLISIONS_SQL),
    "check_blob_size": (row_jobs.check_blob_size, A.CHECK_BLOB_SIZE_SQL),
    "identity_collisions": (audit_jobs.identity_collisions, A.IDENTITY_COLLISIONS_SQL),
    "orphan_references": (audit_jobs.orphan_references, A.ORPHAN_REFERENCES_SQL),
    "column_drift": (audit_jobs.column_drift, A.COLUMN_DRIFT_SQL),
    "clustering_index": (audit_jobs.clustering_index, A.CLUSTERING_INDEX_SQL),
    "migration_units": (audit_jobs.migration_units, A.MIGRATION_UNITS_SQL),
    "consolidate_staff": (audit_jobs.consolidate_staff, CONSOLIDATE_STAFF_SQL),
}


def test_jdbc_read_plan_bounds(spark, sf001):
    import math

    from . import brute as B
    plan = {(r["server"], r["schema"], r["table_name"]): r
            for r in audit_jobs.jdbc_read_plan(spark, sf001).collect()}
    tables = B.table(sf001, "src_tables")
    base = tables[(tables.table_type == "BASE TABLE")
                  & ~tables.table_schema.isin(["information_schema", "mysql", "performance_schema",
                                               "sys"])]
    assert set(plan) == set(zip(base.server, base.table_schema, base.table_name))
    for key, r in plan.items():
        if r["partition_column"] is None:
            assert r["num_partitions"] == 1 and r["lower_bound"] is None
        else:
            t = base[(base.server == key[0]) & (base.table_schema == key[1])
                     & (base.table_name == key[2])].iloc[0]
            assert r["num_partitions"] == max(1, math.ceil((t.data_length or 0) / (128 * 2**20)))
            assert r["upper_bound"] >= r["lower_bound"] == 1


def test_quarantine_summary_covers_rejects(spark, sf001):
    import tempfile

    from fleetshift.jobs import migrate_jobs
    target = tempfile.mkdtemp(prefix="run-q-")
    report = {r["server"]: r["rows_rejected"]
              for r in migrate_jobs.copy_staff(spark, sf001, target).collect()}
    summary = audit_jobs.quarantine_summary(spark, sf001, target).collect()
    per_server = {}
    for r in summary:
        per_server[r["server"]] = per_server.get(r["server"], 0) + r["rows"]
        assert r["kind"] in ("cast", "not_null", "check", "enum", "set", "partition")
    for server, rejected in report.items():
        assert per_server.get(server, 0) >= rejected



@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_audit_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    df = job(spark, root)
    assert_same(df, sql, root, df.columns)

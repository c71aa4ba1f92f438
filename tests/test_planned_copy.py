"""Copies by an edited plan, and their comparison with the export; the catalog and all rows are made up for the test."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from fleetshift.jobs import migrate_jobs

from .conftest import data_dir


def tables(*names, server="a", **more):
    return [{"server": server, "table_schema": "shop", "table_type": "BASE TABLE", "table_name": n} | more for n in names]


def ranges(table, expression, method="LIST", bounds=("0,1,2,3,4", "5,6,7,8,9,11,12")):
    return [{"server": "a", "table_schema": "shop", "table_name": table, "partition_name": f"p{i}", "partition_method": method,
             "partition_expression": expression, "partition_description": b, "partition_ordinal_position": i + 1}
            for i, b in enumerate(bounds)]


def test_without_edits_all_counts_equal_the_plain_copy(spark):
    source = data_dir("sf0.001")
    target, plain = (tempfile.mkdtemp(prefix="run-plain-") for _ in range(2))
    report = {tuple(r[:3]): r["rows_written"] for r in migrate_jobs.copy_tables(spark, source, plain).collect()}
    edited = Counter()
    for r in migrate_jobs.copy_edited_plan(spark, source, target, edit=lambda *_: None).collect():
        edited[tuple(r[:3])] += r["rows_written"]
    assert edited == {name: n for name, n in report.items() if n}
    staff = {r["server"]: r["rows_written"] for r in migrate_jobs.copy_staff(spark, source, f"{plain}/staff").collect()}
    assert staff == {name[0]: n for name, n in report.items() if name[1:] == ("hr", "staff")}
    found = migrate_jobs.verify_copy(spark, source, plain).collect()
    assert len(found) == len(report) and not any(r["missing_rows"] or r["extra_rows"] for r in found)
    assert {tuple(r[:3]): r["source_rows"] - r["rejected_rows"] for r in found} == report

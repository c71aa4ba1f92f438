"""Physical plans: no Python UDFs, no window over all rows, pruned and filtered scans."""

from __future__ import annotations

import re

import pytest

from fleetshift.jobs import audit_jobs, catalog_jobs, row_jobs


def plan_text(spark, df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return "\n".join(r[0] for r in spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test")
                     .collect())


ROW_JOBS = [row_jobs.cast_table, row_jobs.check_unique, row_jobs.check_foreign_keys,
            row_jobs.route_list, row_jobs.route_subpartitions, row_jobs.assign_identity,
            row_jobs.check_predicates, audit_jobs.violation_summary, audit_jobs.column_profile,
            audit_jobs.largest_tables, catalog_jobs.partitions, audit_jobs.exact_repeats]


def bracket_groups(text: str) -> list[str]:
    """Top-level [...] groups of a plan node's argument line."""
    groups, depth, start = [], 0, None
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i + 1
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start:i])
    return groups


def window_partitions(text: str) -> list[str]:
    """The partition spec of every Window node of a formatted plan."""
    lines = text.splitlines()
    specs = []
    for i, line in enumerate(lines):
        if re.fullmatch(r"\(\d+\) Window", line.strip()):
            args = next(x for x in lines[i + 1:] if x.startswith("Arguments:"))
            specs.append(bracket_groups(args)[1])
    return specs


@pytest.mark.parametrize("job", ROW_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_global_window(spark, sf001, job):
    text = plan_text(spark, job(spark, sf001))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", text)
    for spec in window_partitions(text):
        assert spec.strip(), "a window without partition keys"


def test_window_checks_see_windows(spark, sf001):
    specs = window_partitions(plan_text(spark, audit_jobs.largest_tables(spark, sf001)))
    assert specs and all(s.startswith("server") for s in specs)
    text = plan_text(spark, audit_jobs.largest_tables(spark, sf001))
    assert "WindowGroupLimit" in text


def test_scans_are_pruned_and_filtered(spark, sf001):
    text = plan_text(spark, row_jobs.check_blob_size(spark, sf001))
    assert "ReadSchema: struct<server:string,photo:binary>" in text
    text = plan_text(spark, audit_jobs.late_changes(spark, sf001))
    assert "ReadSchema: struct<server:string,id:bigint,last_update:timestamp_ntz>" in text
    assert re.search(r"PushedFilters: \[.*GreaterThan\(last_update", text)
    text = plan_text(spark, catalog_jobs.views(spark, sf001))
    assert re.search(r"PushedFilters: \[.*EqualTo\(table_type,VIEW\)", text)

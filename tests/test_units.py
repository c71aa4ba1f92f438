"""Unit cases: load order with cycles, index layout, partitioned writes, checks, defaults."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetshift.jobs import row_jobs
from fleetshift.operators import audit as A
from fleetshift.sources.catalog import Catalog
from fleetshift.sources.schemas import CATALOG_SCHEMAS

from . import brute as B


def _catalog(spark, **tables):
    cat = Catalog(spark, "/nonexistent")
    for name, rows in tables.items():
        cat._frames[name] = spark.createDataFrame(rows, CATALOG_SCHEMAS[name])
    for name, schema in CATALOG_SCHEMAS.items():
        cat._frames.setdefault(name, spark.createDataFrame([], schema))
    return cat


def _table(server, schema, name):
    return (server, schema, name, "BASE TABLE", "InnoDB", 0, 0, 0, None, None, None, None, None)


def _fk(server, schema, table, name, remote):
    cons = (server, schema, name, table, "FOREIGN KEY", "YES", None, "NO ACTION", "CASCADE", remote)
    key = (server, schema, name, schema, table, "c", 1, 1, schema, remote, "id")
    return cons, key


def test_fk_load_order_levels_and_cycles(spark):
    # a <- b <- c ; d <-> e (cycle) ; f -> d ; g self-reference ; h -> missing table
    edges = [("b", "a"), ("c", "b"), ("d", "e"), ("e", "d"), ("f", "d"), ("g", "g"), ("h", "zz")]
    cons, keys = zip(*[_fk("s1", "db", t, f"fk_{t}_{r}", r) for t, r in edges])
    cat = _catalog(spark, src_tables=[_table("s1", "db", n) for n in "abcdefgh"]
                   + [_table("s2", "db", "a")],
                   src_constraints=list(cons), src_key_columns=list(keys))
    got = {(r["server"], r["table_name"]): r["level"] for r in A.fk_load_order(cat).collect()}
    assert got == {("s1", "a"): 0, ("s1", "b"): 1, ("s1", "c"): 2, ("s1", "d"): None,
                   ("s1", "e"): None, ("s1", "f"): None, ("s1", "g"): 0, ("s1", "h"): 0,
                   ("s2", "a"): 0}


def test_cluster_by_index_layout(spark, sf001):
    target = tempfile.mkdtemp(prefix="run-cluster-")
    out = row_jobs.cluster_by_index(spark, sf001, target)
    raw = spark.read.parquet(os.path.join(sf001, "staff_rows.parquet"))
    assert out.exceptAll(raw).count() == 0 and raw.exceptAll(out).count() == 0

    def key(r):
        store = B.cast_int(r["store_id"])[0]
        hired = B.cast_date(r["hired"])[0]
        return (store is not None, store or 0, hired is not None, -(hired.toordinal() if hired else 0))

    for server_dir in glob.glob(os.path.join(target, "server=*")):
        ranges = []
        for f in sorted(glob.glob(os.path.join(server_dir, "*.parquet"))):
            rows = pq.read_table(f).to_pylist()
            if not rows:
                continue
            keys = [key(r) for r in rows]
            assert keys == sorted(keys), f
            ranges.append((keys[0], keys[-1]))
        ranges.sort()
        for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
            assert hi <= lo


def test_write_partitioned_counts(spark, sf001):
    target = tempfile.mkdtemp(prefix="run-parts-")
    got = {(r["partition_name"], r["subpartition_name"]): r["rows"]
           for r in row_jobs.write_partitioned(spark, sf001, target).collect()}
    routed = {(r["partition_name"], r["subpartition_name"]): r["rows"]
              for r in row_jobs.route_subpartitions(spark, sf001).collect()}
    rejected = routed.pop((None, None), 0)
    assert got == routed
    assert sum(got.values()) == B.table(sf001, "staff_rows").shape[0] - rejected
    assert all(os.path.isdir(os.path.join(target, f"partition_name={p}", f"subpartition_name={s}"))
               for p, s in got)
    again = {(r["partition_name"], r["subpartition_name"]): r["rows"]
             for r in row_jobs.write_partitioned(spark, sf001, target).collect()}
    assert again == got


def test_check_predicates_salary(spark, odd):
    rows = B.table(odd, "staff_rows")
    cons = B.table(odd, "src_constraints")
    chk = cons[(cons.constraint_schema == "hr") & (cons.table_name == "staff")
               & (cons.constraint_type == "CHECK")]
    expected = {}
    for s, n in zip(chk.server, chk.constraint_name):
        sal = [B.cast_salary(v)[0] for v in rows[rows.server == s].salary]
        expected[(s, n)] = sum(1 for v in sal if v is not None and v < 0)
    got = {(r["server"], r["constraint_name"]): r["violations"]
           for r in row_jobs.check_predicates(spark, odd).collect()}
    assert got == expected


def test_apply_defaults(spark, odd):
    rows = B.table(odd, "staff_rows")
    cols = B.table(odd, "src_columns")
    staff = cols[(cols.table_schema == "hr") & (cols.table_name == "staff")]
    defaults = {(s, c): d for s, c, d in zip(staff.server, staff.column_name, staff.column_default)}
    now = dt.datetime(2026, 12, 1, 2, 0)
    expected = Counter()
    for r in rows.to_dict("records"):
        s = r["server"]
        sep = B.cast_date(B.none(defaults.get((s, "separated"))))[0]
        lu = B.none(defaults.get((s, "last_update")))
        expected[(s, B.none(r["id"]), B.none(defaults.get((s, "grade"))), sep,
                  now if lu == "CURRENT_TIMESTAMP" else None)] += 1
    got = Counter((r["server"], r["id"], r["grade"], r["separated"], r["last_update"])
                  for r in row_jobs.apply_defaults(spark, odd).collect())
    assert got == expected


def test_cast_errors_for_made_up_rows(spark):
    """Dirty values made up for the test: bad dates, wide salaries, long names, big ids."""
    from fleetshift.operators.convert import cast_staff
    from fleetshift.plans.rules import ColumnSpec, TableSpec
    from fleetshift.sources.schemas import STAFF_SCHEMA
    spec = TableSpec("hr", "staff", (
        ColumnSpec("id", 1, "int", "int", None), ColumnSpec("first_name", 2, "varchar", "string", 30),
        ColumnSpec("hired", 5, "date", "date", None),
        ColumnSpec("salary", 12, "decimal", "decimal(9,2)", None)))
    base = dict.fromkeys(STAFF_SCHEMA.fieldNames())
    rows = [
        {**base, "server": "s", "id": 2**31, "first_name": "x" * 31, "hired": "2019-02-30",
         "salary": "12345678.90"},
        {**base, "server": "s", "id": 5, "first_name": " ok ", "hired": "2001-12-31", "salary": "52000"},
        {**base, "server": "s", "id": None, "first_name": None, "hired": "0000-00-00", "salary": "n/a"},
        {**base, "server": "s", "id": -1, "first_name": "é" * 30, "hired": "31/12/2001", "salary": "-1.5"},
    ]
    df = spark.createDataFrame(rows, STAFF_SCHEMA)
    got = [(r["id"], r["hired"], r["salary"], r["cast_errors"])
           for r in cast_staff(df, spec).collect()]
    from decimal import Decimal
    assert got == [
        (None, None, None, ["id", "first_name", "hired", "salary"]),
        (5, dt.date(2001, 12, 31), Decimal("52000.00"), []),
        (None, None, None, ["hired", "salary"]),
        (-1, None, Decimal("-1.50"), ["hired"]),
    ]


def test_typed_columns_order_names_types_and_options(spark, sf001):
    from fleetshift.jobs import plan_jobs
    from fleetshift.sources.rows import read_staff, typed_columns
    plan = (plan_jobs.read_table(spark, sf001).filter(F.col("server") == "core01.fleet.test")
            .orderBy("position").collect())
    cols = [{"source": r["column_name"].upper(), "name": f"t_{r['column_name']}",
             "spark_type": r["spark_type"], "nullable": r["nullable"],
             "options": {"max_blob_size": 32767} if r["spark_type"] == "binary" else None}
            for r in plan]
    df = typed_columns(read_staff(spark, sf001), cols)
    assert df.columns == [f"t_{r['column_name']}" for r in plan]
    types = dict(df.dtypes)
    assert types["t_id"] == "int" and types["t_salary"] == "decimal(9,2)"
    assert types["t_hired"] == "date" and types["t_photo"] == "binary"
    assert df.schema["t_photo"].metadata["max_blob_size"] == "32767"
    assert df.count() == B.table(sf001, "staff_rows").shape[0]


def test_snapshot_fills_missing_visibility(spark, odd):
    from fleetshift.sources.catalog import read_validated
    df = read_validated(spark, os.path.join(odd, "src_statistics.parquet"), "src_statistics")
    assert df.filter(F.col("is_visible").isNull()).count() == 0
    raw = B.table(odd, "src_statistics")
    assert df.count() == raw.shape[0]


def test_snapshot_skips_and_logs_a_malformed_table(spark, sf001):
    """A made-up source folder where one catalog file has a wrong column type."""
    import shutil

    import pyarrow as pa

    from fleetshift.jobs import catalog_jobs
    src = tempfile.mkdtemp(prefix="run-src-")
    for f in glob.glob(os.path.join(sf001, "src_*.parquet")):
        shutil.copyfile(f, os.path.join(src, os.path.basename(f)))
    t = pq.read_table(os.path.join(src, "src_triggers.parquet"))
    bad = t.set_column(t.schema.get_field_index("action_order"), "action_order",
                       pa.array([str(v) for v in t.column("action_order").to_pylist()]))
    pq.write_table(bad, os.path.join(src, "src_triggers.parquet"))
    snap = tempfile.mkdtemp(prefix="run-snap-")
    counts = catalog_jobs.snapshot_catalog(spark, src, snap)
    tables = {r["catalog_table"] for r in counts.collect()}
    assert "src_triggers" not in tables and "src_tables" in tables
    log = spark.read.parquet(os.path.join(snap, "log")).collect()
    assert [r["object_name"] for r in log] == ["src_triggers"]
    expected = B.table(sf001, "src_tables").groupby("server").size().to_dict()
    got = {r["server"]: r["rows"] for r in counts.collect() if r["catalog_table"] == "src_tables"}
    assert got == expected


def test_review_rows_match_counts(spark, sf001):
    from fleetshift.operators import validate as V
    from fleetshift.plans import rules as R
    from fleetshift.jobs.common import staff
    s = staff(spark, sf001)
    keys = R.key_rules(s.catalog, "hr", "staff")
    fks = R.foreign_key_rules(s.catalog, "hr", "staff")
    counts = {(r["server"], r["constraint_name"]): r["violating_rows"]
              for r in V.check_unique(s.cast, keys, s.spec).collect()}
    rows = V.unique_violations(s.cast, keys, s.spec).groupBy("server", "constraint_name").count()
    got = {(r["server"], r["constraint_name"]): r["count"] for r in rows.collect()}
    assert got == {k: v for k, v in counts.items() if v}
    orphans = {(r["server"], r["constraint_name"]): r["orphan_rows"]
               for r in V.check_foreign_keys(s.cast, fks, s.spec).collect()}
    rows = V.orphan_rows(s.cast, fks, s.spec).groupBy("server", "constraint_name").count()
    got = {(r["server"], r["constraint_name"]): r["count"] for r in rows.collect()}
    assert got == {k: v for k, v in orphans.items() if v}


def test_work_root_without_configured_checkpoint_folder(spark, monkeypatch):
    from fleetshift import workspace
    real_get = spark.conf.get

    def get(key, default=None):
        if key in (workspace.WORK_CONF, "spark.checkpoint.dir"):
            return default
        return real_get(key, default)

    previous = real_get(workspace.WORK_CONF, None)
    monkeypatch.setattr(spark.conf, "get", get)
    try:
        root = workspace.work_root(spark)
        assert root.endswith("/fleetshift") and os.path.isdir(os.path.dirname(root))
    finally:
        monkeypatch.undo()
        if previous is None:
            spark.conf.unset(workspace.WORK_CONF)
        else:
            spark.conf.set(workspace.WORK_CONF, previous)

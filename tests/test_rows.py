"""Row operators on the staff export against brute-force Python references."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetshift.jobs import audit_jobs, row_jobs

from . import brute as B

FOLDERS = ["sf001", "odd"]


@pytest.fixture(scope="module")
def staff_pd(request):
    cache = {}

    def get(folder):
        if folder not in cache:
            cache[folder] = B.table(folder, "staff_rows")
        return cache[folder]
    return get


@pytest.mark.parametrize("folder", FOLDERS)
def test_cast_table(spark, request, staff_pd, folder):
    root = request.getfixturevalue(folder)
    rows = staff_pd(root)
    expected = Counter()
    for r in rows.to_dict("records"):
        c = B.cast_row(r)
        expected[(r["server"], c["id"], c["hired"], c["separated"], c["store_id"], c["salary"],
                  tuple(c["errors"]))] += 1
    got = Counter((r["server"], r["id"], r["hired"], r["separated"], r["store_id"], r["salary"],
                   tuple(r["cast_errors"]))
                  for r in row_jobs.cast_table(spark, root).collect())
    assert got == expected


def _staff_column_rule(root, column, field):
    cols = B.table(root, "src_columns")
    sel = cols[(cols.table_schema == "hr") & (cols.table_name == "staff") & (cols.column_name == column)]
    return dict(zip(sel.server, sel[field]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_check_enum_and_set(spark, request, staff_pd, folder):
    root = request.getfixturevalue(folder)
    rows = staff_pd(root)
    grade = {s: B.members(t) for s, t in _staff_column_rule(root, "grade", "column_type").items()}
    skills = {s: B.members(t) for s, t in _staff_column_rule(root, "skills", "column_type").items()}
    exp_enum, exp_set = Counter(), Counter()
    for r in rows.to_dict("records"):
        g, k, s = B.none(r["grade"]), B.none(r["skills"]), r["server"]
        if g is not None and s in grade and g not in grade[s]:
            exp_enum[(s, g)] += 1
        if k is not None and k != "" and s in skills and any(e not in skills[s] for e in k.split(",")):
            exp_set[(s, k)] += 1
    got_enum = {(r["server"], r["value"]): r["rows"] for r in row_jobs.check_enum(spark, root).collect()}
    got_set = {(r["server"], r["value"]): r["rows"] for r in row_jobs.check_set(spark, root).collect()}
    assert got_enum == dict(exp_enum)
    assert got_set == dict(exp_set)


@pytest.mark.parametrize("folder", FOLDERS)
def test_check_not_null(spark, request, staff_pd, folder):
    root = request.getfixturevalue(folder)
    rows = staff_pd(root)
    cols = B.table(root, "src_columns")
    nn = cols[(cols.table_schema == "hr") & (cols.table_name == "staff") & (cols.is_nullable == "NO")]
    expected = {}
    for s, c in zip(nn.server, nn.column_name):
        n = int(rows[rows.server == s][c].isna().sum())
        if n:
            expected[(s, c)] = n
    got = {(r["server"], r["column_name"]): r["violations"]
           for r in row_jobs.check_not_null(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_unique_and_foreign_keys(spark, request, staff_pd, folder):
    root = request.getfixturevalue(folder)
    rows = staff_pd(root)
    cast = [(r["server"], B.cast_row(r), B.none(r["email"])) for r in rows.to_dict("records")]
    cons = B.table(root, "src_constraints")
    kc = B.table(root, "src_key_columns")
    staff_keys = kc[(kc.constraint_schema == "hr") & (kc.table_name == "staff")]
    types = dict(zip(zip(cons.server, cons.constraint_schema, cons.table_name, cons.constraint_name),
                     cons.constraint_type))
    keys = {}
    for r in staff_keys.sort_values("ordinal_position").to_dict("records"):
        t = types.get((r["server"], "hr", "staff", r["constraint_name"]))
        if t in ("PRIMARY KEY", "UNIQUE"):
            name = "staff_pkey" if r["constraint_name"] == "PRIMARY" else r["constraint_name"]
            keys.setdefault((r["server"], name, t == "PRIMARY KEY"), []).append(r["column_name"])
    expected = {}
    for (server, name, primary), columns in keys.items():
        vals = [tuple(c[col] if col != "email" else e for col in columns)
                for s, c, e in cast if s == server]
        counts = Counter(v for v in vals if None not in v)
        viol = sum(n for n in counts.values() if n > 1)
        if primary:
            viol += sum(1 for v in vals if None in v)
        expected[(server, name)] = (viol, sum(1 for n in counts.values() if n > 1))
    got = {(r["server"], r["constraint_name"]): (r["violating_rows"], r["repeated_keys"])
           for r in row_jobs.check_unique(spark, root).collect()}
    assert got == expected

    fk_servers = {r["server"] for r in staff_keys.to_dict("records")
                  if types.get((r["server"], "hr", "staff", r["constraint_name"])) == "FOREIGN KEY"}
    expected_fk = {}
    for server in fk_servers:
        ids = {c["id"] for s, c, _ in cast if s == server and c["id"] is not None}
        orphans = [c["manager_id"] for s, c, _ in cast
                   if s == server and c["manager_id"] is not None and c["manager_id"] not in ids]
        expected_fk[(server, "fk_staff_manager")] = (len(orphans), len(set(orphans)))
    got_fk = {(r["server"], r["constraint_name"]): (r["orphan_rows"], r["missing_parents"])
              for r in row_jobs.check_foreign_keys(spark, root).collect()}
    assert got_fk == expected_fk


def _route_expected(rows, key_of, pick):
    out = Counter()
    for r in rows.to_dict("records"):
        out[(r["server"], pick(key_of(r)))] += 1
    return dict(out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_route_list_range_hash(spark, request, staff_pd, folder):
    root = request.getfixturevalue(folder)
    rows = staff_pd(root)
    def store(r):
        return B.cast_row(r)["store_id"]

    lists = {v: n for n, vs in row_jobs.STAFF_LIST_SCHEME for v in vs}

    def rng(k):
        if k is None:
            return None
        for name, hi in row_jobs.STAFF_RANGE_SCHEME:
            if hi is None or k < hi:
                return name

    def hsh(k):
        k = 0 if k is None else k
        return f"p{abs(int(math.fmod(k, 4)))}"

    for job, pick in ((row_jobs.route_list, lambda k: lists.get(k)),
                      (row_jobs.route_range, rng), (row_jobs.route_hash, hsh)):
        got = {(r["server"], r["partition_name"]): r["rows"] for r in job(spark, root).collect()}
        assert got == _route_expected(rows, store, pick), job.__name__


@pytest.mark.parametrize("folder", FOLDERS)
def test_route_subpartitions(spark, request, staff_pd, folder):
    root = request.getfixturevalue(folder)
    rows = staff_pd(root)
    exp_rows, exp_sal = Counter(), {}
    for r in rows.to_dict("records"):
        c = B.cast_row(r)
        d = c["hired"]
        if d is None:
            key = (None, None)
        else:
            p = "p1995" if d.year < 1995 else "p2010" if d.year < 2010 else "pmax"
            key = (p, f"{p}sp{d.day % 2}")
        exp_rows[key] += 1
        if c["salary"] is not None:
            exp_sal[key] = exp_sal.get(key, 0) + c["salary"]
    got = {(r["partition_name"], r["subpartition_name"]): (r["rows"], r["salary_total"])
           for r in row_jobs.route_subpartitions(spark, root).collect()}
    assert got == {k: (n, exp_sal.get(k)) for k, n in exp_rows.items()}


def test_partition_key_reference_points(spark, sf001):
    from fleetshift.functions.keys import day_number, epoch_seconds
    df = spark.createDataFrame([("2000-01-01",), ("1970-01-01",)], "d string") \
        .select(F.col("d").cast("date").alias("d"))
    got = df.select(epoch_seconds(F.col("d")), day_number(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(946684800, 730485), (0, 719528)]
    out = row_jobs.partition_key(spark, sf001)
    assert out.count() == B.table(sf001, "staff_rows").shape[0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_assign_identity_dense_and_split_independent(spark, request, staff_pd, folder):
    root = request.getfixturevalue(folder)
    rows = staff_pd(root)
    tables = B.table(root, "src_tables")
    ai = tables[(tables.table_schema == "hr") & (tables.table_name == "staff")]
    start = {s: (None if B.none(a) is None else int(a) + 1) for s, a in zip(ai.server, ai.auto_increment)}
    got = row_jobs.assign_identity(spark, root)
    a = Counter(tuple(r) for r in got.collect())
    from fleetshift.operators.convert import number_missing_ids
    from fleetshift.plans.rules import identity_start
    from fleetshift.sources.catalog import read_catalog
    from fleetshift.sources.rows import read_staff
    raw = read_staff(spark, root).repartition(7)
    again = number_missing_ids(raw, identity_start(read_catalog(spark, root), "hr", "staff"), buckets=3)
    b = Counter(tuple(r) for r in again.select("server", "id", "had_id", "extracted_at",
                                               "last_update").collect())
    assert a == b
    assert sum(a.values()) == len(rows)
    for server, grp in rows[rows.id.isna()].groupby("server"):
        new = sorted(r[1] for r in a.elements() if r[0] == server and not r[2])
        if start.get(server) is None:
            assert all(v is None for v in new)
        else:
            assert new == list(range(start[server], start[server] + len(grp)))
            order = sorted(zip(grp.extracted_at, grp.last_update))
            numbered = sorted(((r[3], r[4]), r[1]) for r in a.elements() if r[0] == server and not r[2])
            assert [k for k, _ in numbered] == [tuple(x) for x in order]


@pytest.mark.parametrize("folder", FOLDERS)
def test_simple_audits(spark, request, staff_pd, folder):
    root = request.getfixturevalue(folder)
    rows = staff_pd(root)
    snap = B.dt.datetime(2026, 12, 1, 2, 0)
    late = rows[rows.last_update > snap]
    exp = {s: (len(g), g.id.dropna().nunique(), g.last_update.max().to_pydatetime())
           for s, g in late.groupby("server")}
    got = {r["server"]: (r["late_rows"], r["late_ids"], r["last_change"])
           for r in audit_jobs.late_changes(spark, root).collect()}
    assert got == exp

    keyed = rows.astype(object).where(rows.notna(), None)
    tuples = Counter(tuple(v if not isinstance(v, (bytes, bytearray)) else bytes(v) for v in r)
                     for r in keyed.itertuples(index=False))
    per = {}
    for t, n in tuples.items():
        p = per.setdefault(t[0], [0, 0])
        p[0] += n
        p[1] += 1
    got = {r["server"]: (r["rows"], r["distinct_rows"], r["repeated_rows"])
           for r in audit_jobs.exact_repeats(spark, root).collect()}
    assert got == {s: (a, b, a - b) for s, (a, b) in per.items()}

    exp_z = {}
    for s, g in rows.groupby("server"):
        for c in ("hired", "separated"):
            vals = [B.none(v) for v in g[c]]
            exp_z[(s, c)] = (sum(v == "0000-00-00" for v in vals),
                             sum(v is not None and v != "0000-00-00" and B.cast_date(v)[1] for v in vals),
                             sum(v is None for v in vals))
    got = {(r["server"], r["column_name"]): (r["zero_dates"], r["invalid_dates"], r["nulls"])
           for r in audit_jobs.zero_dates(spark, root).collect()}
    assert got == exp_z

    emails = rows[rows.email.notna()]
    exp_c = {}
    for (s, f), g in emails.groupby([emails.server, emails.email.str.lower()]):
        if g.email.nunique() >= 2:
            exp_c[(s, f)] = (g.email.nunique(), len(g))
    got = {(r["server"], r["folded"]): (r["spellings"], r["rows"])
           for r in audit_jobs.case_collisions(spark, root).collect()}
    assert got == exp_c


@pytest.mark.parametrize("folder", FOLDERS)
def test_profile_and_quantiles(spark, request, staff_pd, folder):
    root = request.getfixturevalue(folder)
    rows = staff_pd(root)
    prof = {(r["server"], r["column_name"]): r for r in audit_jobs.column_profile(spark, root).collect()}
    for s, g in rows.groupby("server"):
        for c in ("id", "email", "hired", "photo", "salary", "store_id"):
            r = prof[(s, c)]
            vals = [B.none(v) for v in g[c]]
            nn = [bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in vals if v is not None]
            assert r["rows"] == len(g) and r["nulls"] == len(vals) - len(nn)
            exact = len(set(nn))
            assert abs(r["distinct_estimate"] - exact) <= 0.05 * exact
            if c in ("email", "hired", "salary"):
                assert r["max_length"] == (max(len(v) for v in nn) if nn else None)
            elif c == "photo":
                assert r["max_length"] == (max(len(v) for v in nn) if nn else None)
            else:
                assert r["max_length"] is None
    q = {r["server"]: r for r in audit_jobs.salary_quantiles(spark, root).collect()}
    for s, g in rows.groupby("server"):
        vals = sorted(float(B.cast_salary(v)[0]) for v in g.salary if B.cast_salary(v)[0] is not None)
        if not vals:
            assert s not in q
            continue
        assert q[s]["n"] == len(vals)
        for p, name in ((0.5, "p50"), (0.9, "p90")):
            exact = vals[max(math.ceil(p * len(vals)) - 1, 0)]
            assert abs(q[s][name] - exact) <= 0.02 * abs(exact) + 1e-9


def test_staff_latest_order_independent(spark, sf001, staff_pd):
    from fleetshift.operators.audit import latest_rows
    from fleetshift.sources.rows import read_staff
    raw = read_staff(spark, sf001)
    a = latest_rows(raw)
    b = latest_rows(raw.unionByName(raw).repartition(5).orderBy(F.rand(3)))
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    rows = staff_pd(sf001)
    with_id = rows[rows.id.notna()]
    assert a.count() == with_id.groupby(["server", "id"]).ngroups
    best = with_id.sort_values(["last_update", "extracted_at"]).groupby(["server", "id"]).tail(1)
    got = {(r["server"], r["id"]): (r["last_update"], r["extracted_at"]) for r in a.collect()}
    for r in best.itertuples():
        assert got[(r.server, r.id)] == (r.last_update.to_pydatetime(), r.extracted_at.to_pydatetime())

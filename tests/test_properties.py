"""Property tests on small made-up inputs: routing and identity numbering."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetshift.operators import layout as L
from fleetshift.operators.convert import number_missing_ids
from fleetshift.plans.rules import ColumnSpec, TableSpec

SPEC = TableSpec("db", "t", (ColumnSpec("k", 1, "int", "bigint", None),))
keys = st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=40)


def reference(method, parts, k):
    if method == "HASH":
        return parts[abs(int(math.fmod(0 if k is None else k, len(parts))))]["name"]
    default = next((p["name"] for p in parts if p.get("is_default")), None)
    if k is None:
        return default
    for p in parts:
        if p.get("is_default"):
            continue
        if method == "LIST" and k in p["values"]:
            return p["name"]
        if method == "RANGE" and (p["lo"] is None or k >= p["lo"]) and (p["hi"] is None or k < p["hi"]):
            return p["name"]
    return default


@st.composite
def schemes(draw):
    method = draw(st.sampled_from(["LIST", "RANGE", "HASH"]))
    n = draw(st.integers(1, 5))
    if method == "HASH":
        parts = [{"name": f"p{i}"} for i in range(n)]
    elif method == "LIST":
        pool = draw(st.lists(st.integers(-50, 50), min_size=n, max_size=3 * n, unique=True))
        parts = [{"name": f"p{i}", "values": pool[i::n]} for i in range(n)]
    else:
        bounds = sorted(draw(st.lists(st.integers(-50, 50), min_size=n, max_size=n, unique=True)))
        los = [None if draw(st.booleans()) else bounds[0] - 5] + bounds[:-1]
        his = bounds[:-1] + [None if draw(st.booleans()) else bounds[-1]]
        parts = [{"name": f"p{i}", "lo": lo, "hi": hi} for i, (lo, hi) in enumerate(zip(los, his))]
    if method != "HASH" and draw(st.booleans()):
        parts.append({"name": "pdef", "is_default": True})
    return method, parts


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(scheme=schemes(), ks=keys)
def test_route_matches_reference(spark, scheme, ks):
    method, parts = scheme
    df = spark.createDataFrame([(i, k) for i, k in enumerate(ks)], "i int, k bigint")
    routed = L.route(df, L.scheme_literal(method, "`k`", parts), SPEC)
    got = {r["i"]: (r["partition_name"], r["route_rejected"]) for r in routed.collect()}
    for i, k in enumerate(ks):
        want = reference(method, parts, k)
        assert got[i] == (want, want is None), (method, parts, k)


rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(1, 30)),
                          st.integers(0, 5)), min_size=1, max_size=60)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=rows, buckets=st.integers(1, 7), splits=st.integers(1, 5))
def test_numbering_is_dense_and_split_independent(spark, data, buckets, splits):
    base = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame([(s, i, base + dt.timedelta(minutes=m), base)
                                for s, i, m in data],
                               "server string, id bigint, extracted_at timestamp_ntz, "
                               "last_update timestamp_ntz").repartition(splits)
    starts = spark.createDataFrame([("a", 100), ("b", 1)], "server string, start bigint")
    out = number_missing_ids(df, starts, buckets=buckets).collect()
    assert len(out) == len(data)
    for server, start in (("a", 100), ("b", 1)):
        missing = sorted(m for s, i, m in data if s == server and i is None)
        numbered = sorted((r["extracted_at"], r["id"]) for r in out
                          if r["server"] == server and not r["had_id"])
        assert [i for _, i in numbered] == list(range(start, start + len(missing)))
        assert [(t - base).seconds // 60 for t, _ in numbered] == missing
    assert all(r["id"] is None for r in out if r["server"] == "c" and not r["had_id"])
    supplied = sorted((s, i) for s, i, _ in data if i is not None)
    assert sorted((r["server"], r["id"]) for r in out if r["had_id"]) == supplied

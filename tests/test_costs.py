"""Routine texts, migration costs and the fleet summary against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import pytest

from fleetshift.jobs import catalog_jobs

SYSTEM = {"information_schema", "mysql", "performance_schema", "sys"}


class Tables:
    """Rows of the catalog tables of one folder, without system schemas."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, name, schema):
        cursor = duckdb.execute(f"SELECT * FROM '{self.folder}/src_{name}.parquet'")
        names = [d[0] for d in cursor.description]
        rows = [dict(zip(names, r)) for r in cursor.fetchall()]
        return [r for r in rows if r[schema] not in SYSTEM]


def routines(read):
    """(server, schema, name, is procedure, source) of every routine with parameters."""
    lists = defaultdict(list)
    for p in read("parameters", "specific_schema"):
        if p["ordinal_position"] > 0:
            words = [p[c] for c in ("parameter_mode", "parameter_name", "dtd_identifier") if p[c] is not None]
            lists[p["server"], p["specific_schema"], p["specific_name"]].append((p["ordinal_position"], " ".join(words)))
    out = []
    for r in read("routines", "routine_schema"):
        found = lists.get((r["server"], r["routine_schema"], r["routine_name"]))
        if found is None:
            continue
        kind, result = r["routine_type"], []
        if kind == "FUNCTION":
            result = ["RETURNS", r["dtd_identifier"]]
        words = [f"CREATE {kind}", r["routine_name"], "(", ", ".join(text for _, text in sorted(found)), ")", *result,
                 r["routine_definition"]]
        source = " ".join(w for w in words if w is not None) if kind in ("PROCEDURE", "FUNCTION") else None
        out.append((r["server"], r["routine_schema"], r["routine_name"], kind == "PROCEDURE", source))
    return out


def costs(read):
    """Content and hours of each (server, schema, task)."""
    found = defaultdict(list)
    sizes = {}
    for t in read("tables", "table_schema"):
        place = t["server"], t["table_schema"]
        if t["table_type"] == "VIEW":
            found[*place, "views"].append(len((t["view_definition"] or "").encode()))
        else:
            found[*place, "tables"].append(1)
            sizes[*place, t["table_name"], t["data_length"]] = t["data_length"]
    for (server, schema, *_), size in sizes.items():
        found[server, schema, "data_migration"].append(size)
    for server, schema, _, _, source in routines(read):
        found[server, schema, "functions"].append(len((source or "").encode()))
    for t in read("triggers", "trigger_schema"):
        found[t["server"], t["trigger_schema"], "triggers"].append(len((t["action_statement"] or "").encode()))
    per_hour = {"tables": ("count", 10), "data_migration": ("bytes", 25 * 2 ** 30)}
    out = set()
    for (*place, task), parts in found.items():
        unit, amount = per_hour.get(task, ("characters", 512))
        known = [n for n in parts if n is not None]
        total = sum(known) if known else None
        out.add((*place, task, total, unit, None if total is None else -(-total // amount)))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_routines_costs_and_summary(spark, request, folder):
    folder = request.getfixturevalue(folder)
    read = Tables(folder)
    assert Counter(map(tuple, catalog_jobs.functions(spark, folder).collect())) == Counter(routines(read))
    expected = costs(read)
    assert {tuple(r) for r in catalog_jobs.migration_cost_estimate(spark, folder).collect()} == expected

    def count(rows):
        return Counter(r["server"] if isinstance(r, dict) else r[0] for r in rows)

    views = [t["table_type"] == "VIEW" for t in read("tables", "table_schema")]
    tables = read("tables", "table_schema")
    counts = [count(read("schemata", "schema_name")), count(t for t, v in zip(tables, views) if not v),
              count(t for t, v in zip(tables, views) if v), count(routines(read)), count(read("triggers", "trigger_schema"))]
    data, hours = defaultdict(list), Counter()
    for server, _, task, content, _, spent in expected:
        hours[server] += spent or 0
        if task == "data_migration" and content is not None:
            data[server].append(content)
    assert {tuple(r) for r in catalog_jobs.assess_fleet(spark, folder).collect()} == {
        (s, *[c[s] for c in counts], sum(data[s]) if data[s] else None, hours[s]) for s in counts[0]}

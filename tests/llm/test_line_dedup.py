from __future__ import annotations

from collections import defaultdict

from fleetshift.llm.line_dedup import remove_spread_lines


def plain(rows, sites):
    where, first = defaultdict(set), {}
    for r in sorted(rows, key=lambda r: r["doc_id"]):
        for i, line in enumerate((r["text"] or "").split("\n")):
            if line.strip():
                where[line.strip()].add(r["source"])
                first.setdefault(line.strip(), (r["doc_id"], i))
    return {r["doc_id"]: None if r["text"] is None else "\n".join(
        line for i, line in enumerate(r["text"].split("\n"))
        if not line.strip() or len(where[line.strip()]) < sites or first[line.strip()] == (r["doc_id"], i))
        for r in rows}


def test_equals_a_plain_count_of_sites(odd_docs):
    expected = plain(odd_docs.collect(), 4)
    found = {r["doc_id"]: r["text"] for r in remove_spread_lines(odd_docs, min_sites=4).collect()}
    assert found == expected
    assert found != {r["doc_id"]: r["text"] for r in odd_docs.collect()}


def test_odd_rows(repeated_docs, no_docs):
    assert remove_spread_lines(repeated_docs).count() == repeated_docs.count()
    assert remove_spread_lines(no_docs).collect() == []


def test_runs_no_python(odd_docs):
    plan = remove_spread_lines(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert not any(x in plan for x in ("Python", "Arrow", "Pandas"))

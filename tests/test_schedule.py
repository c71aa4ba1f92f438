"""Copy timetables: random made-up tasks, and the fleet's tables."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from fleetshift.operators.schedule import timetable


def check(seconds, parents, found, workers):
    """Each rule of a schedule, from (chain, worker, start) of each task."""
    ends = {t: start + seconds[t] for t, (_, _, start) in found.items()}
    assert found.keys() == seconds.keys()
    busy = defaultdict(list)
    for task, (chain, worker, start) in found.items():
        assert chain == seconds[task] + max((found[p][0] for p in parents[task]), default=0)
        assert all(ends[p] <= start for p in parents[task]) and 1 <= worker <= workers
        busy[worker].append((start, ends[task]))
    for times in busy.values():
        times.sort()
        assert all(a[1] <= b[0] for a, b in zip(times, times[1:]))
    assert max(ends.values(), default=0) * workers <= sum(seconds.values()) + workers * max((c for c, _, _ in found.values()), default=0)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 50), st.sets(st.integers(0, 30), max_size=4)), max_size=30), st.integers(1, 5))
def test_random_tasks(tasks, workers):
    seconds = {i: s for i, (s, _) in enumerate(tasks)}
    parents = {i: [p for p in needed if p < i] for i, (_, needed) in enumerate(tasks)}
    check(seconds, parents, timetable(seconds, parents, workers), workers)


def test_the_longest_chain_goes_first():
    found = timetable({"a": 1, "b": 1, "c": 9, "d": 5}, {"a": [], "b": [], "c": ["b"], "d": []}, 1)
    assert [t for t, _ in sorted(found.items(), key=lambda x: x[1][2])] == ["b", "c", "d", "a"]

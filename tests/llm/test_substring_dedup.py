from __future__ import annotations

import re

import numpy as np

from fleetshift.llm import substring_dedup
from fleetshift.llm.substring_dedup import remove_repeated_passages


def plain(texts, width):
    """Kept words by document id, window by window in reading order."""
    seen, out = set(), {}
    for doc in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[doc] or "")
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i:i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        out[doc] = " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)
    return out


def test_equals_reading_all_windows_in_order(odd_docs, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_WINDOWS", 1000)  # several hash ranges
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    rows = remove_repeated_passages(odd_docs).collect()
    assert {r["doc_id"]: (r["kept"], r["n_words"], r["n_removed"]) for r in rows} == plain(texts, 20)
    assert all(r["n_removed"] == sum(b - a for a, b in r["removed"]) for r in rows)
    assert sum(r["n_removed"] for r in rows) > 100


def test_stretches_keep_every_window():
    docs, starts = np.array([4, 4, 4, 4, -9, -9]), np.array([0, 1, 2, 7, 8, 9])
    packed = substring_dedup.stretches(docs, starts)
    assert [x.tolist() for x in packed] == [[4, 4, -9], [0, 7, 8], [3, 1, 2]]
    back = substring_dedup.windows_of(packed[0].tobytes(), *map(substring_dedup.planes, packed[1:]))
    assert [x.tolist() for x in back] == [docs.tolist(), starts.tolist()]


def test_least_runs_are_those_of_each_window():
    words = np.random.default_rng(1).integers(0, 1 << 63, 60).astype(np.uint64)
    runs = substring_dedup.window_hashes(words, 5)
    assert substring_dedup.least_runs(words, 20).tolist() == [int(runs[i:i + 16].min()) for i in range(41)]
    assert len(substring_dedup.least_runs(words[:19], 20)) == 0


def test_odd_rows(repeated_docs, no_docs, odd_docs):
    assert remove_repeated_passages(repeated_docs).count() == repeated_docs.count()
    twice = odd_docs.unionByName(odd_docs).where("doc_id is not null")
    once = {r["doc_id"]: r["kept"] for r in remove_repeated_passages(odd_docs).collect()}
    assert {r["doc_id"]: r["kept"] for r in remove_repeated_passages(twice).collect()} == once
    assert remove_repeated_passages(no_docs).collect() == []

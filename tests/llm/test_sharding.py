from __future__ import annotations

import zlib
from collections import defaultdict

from fleetshift.llm.sharding import balance


def check(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_even_and_groups_stay_together(spark):
    texts = [" ".join(["word"] * (1 + i * 37 % 200)) + str(i % 900) for i in range(3000)] + ["hot"] * 1500
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = balance(docs, shards=5, grain=64).collect()
    check(rows, 5)
    sizes, counts, homes = defaultdict(int), defaultdict(int), defaultdict(set)
    for r in rows:
        text = texts[r["doc_id"]]
        assert r["size"] == len(text) + 8 and r["text_crc32"] == zlib.crc32(text.encode())
        sizes[r["shard"]] += r["size"]
        counts[r["shard"]] += 1
        homes[text].add(r["shard"])
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert max(counts.values()) < 1.05 * min(counts.values())
    assert len(homes.pop("hot")) == 5
    assert all(len(x) == 1 for x in homes.values())


def test_odd_rows(repeated_docs, no_docs):
    rows = balance(repeated_docs).collect()
    assert len(rows) == repeated_docs.count()
    check(rows, 24)
    assert balance(no_docs).collect() == []

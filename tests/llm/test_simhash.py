from __future__ import annotations

import re

import numpy as np
import xxhash

from fleetshift.llm.simhash import (components, fingerprint_links, golay_keys, keep_one_of_each,
                                    near_duplicates)


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    n = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable over links of four bits or fewer."""
    own = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and own[b] < own[a]:
                    own[a], changed = own[b], True
    return own


def test_close_fingerprints_share_a_key():
    rng = np.random.default_rng(0)
    prints = rng.integers(0, 2 ** 64, 2000, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, i % 5, replace=False)) for i in range(2000)],
                     dtype=np.uint64)
    sides = [set(zip(*(x.tolist() for x in golay_keys(p)))) for p in (prints, prints ^ flips)]
    assert {row for _, row in sides[0] & sides[1]} == set(range(2000))


def test_equals_comparing_all_texts(odd_docs):
    prints = {r["doc_id"]: plain_print(r["text"]) for r in odd_docs.collect()}
    own = plain_components(prints)
    rows = near_duplicates(odd_docs).collect()
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {k: f"{v:016x}" for k, v in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in rows} == own
    kept = {r["doc_id"] for r in keep_one_of_each(odd_docs).collect()}
    assert kept == set(own.values())


def test_chains_and_dense_groups_of_fingerprints(spark):
    rng = np.random.default_rng(5)
    chain, at = [], 0
    for i in range(60):  # each two bits from the one before
        at ^= 0b11 << i
        chain.append(at)
    centre = int(rng.integers(0, 2 ** 63))
    dense = {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 62, (400, 2))}
    alone = {int(x) for x in rng.integers(0, 2 ** 63, 300)}
    prints = dict(enumerate(dict.fromkeys([*chain, *dense, *alone])))
    frame = spark.createDataFrame([(int(np.int64(np.uint64(p))), i) for i, p in prints.items()],
                                  "print long, id long")
    found = {r["id"]: r["component"] for r in components(fingerprint_links(frame)).collect()}
    assert {i: found.get(i, i) for i in prints} == plain_components(prints)


def test_odd_rows(repeated_docs, no_docs):
    assert near_duplicates(repeated_docs).count() == repeated_docs.count()
    assert keep_one_of_each(repeated_docs).where("doc_id is null").count() == 30
    assert near_duplicates(no_docs).collect() == []

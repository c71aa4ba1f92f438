from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetshift.llm.mixing import SplittingTree, fill_gaps, mix, plan_mix, source_targets


def test_targets_follow_weights_up_to_the_cap():
    assert source_targets([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    assert source_targets([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])
    assert source_targets([0, 7], [5, 2]) == pytest.approx([0, 7])
    assert source_targets([], []) == [] and source_targets([0], [5]) == [0]


def test_tree_deals_out_every_block_once_in_even_shards():
    quotas = [500, 0, 90, 10]
    tree = SplittingTree(quotas, 7, 1)
    source = np.repeat(np.arange(4), quotas)
    block = np.concatenate([np.arange(q) for q in quotas])
    shards = tree.shard(source, block)
    sizes = np.bincount(shards, minlength=7)
    assert sizes.max() - sizes.min() <= 1
    some = np.random.default_rng(0).permutation(600)[:50]
    assert (tree.shard(source[some], block[some]) == shards[some]).all()
    assert np.bincount(shards[source == 0], minlength=7).min() > 40


def test_sources_meet_their_targets(odd_docs):
    rows = plan_mix(odd_docs, block_words=64, shard_words=2000).collect()
    sources = {r["doc_id"]: r["source"] for r in odd_docs.collect()}
    assert len(rows) == len(sources)
    taken, target, longest = Counter(), {}, Counter()
    for r in rows:
        assert r["size"] == 0 or len(r["shards"]) <= 3
        taken[sources[r["doc_id"]]] += r["size"] * len(r["shards"])
        target[sources[r["doc_id"]]] = r["target"]
        longest[sources[r["doc_id"]]] = max(longest[sources[r["doc_id"]]], r["size"])
    for source, words in taken.items():  # documents are taken whole, also one above its source's target
        near = longest[source] / 2 if longest[source] > target[source] else 30
        assert words == pytest.approx(target[source], rel=0.05, abs=near), source
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))


def test_mixed_rows_repeat_documents_as_planned(odd_docs):
    plan = {r["doc_id"]: sorted(r["shards"]) for r in
            plan_mix(odd_docs, block_words=64, shard_words=2000).collect() if r["shards"]}
    mixed = mix(odd_docs, block_words=64, shard_words=2000)
    assert mixed.columns == [*odd_docs.columns, "mix_shard"]
    found = defaultdict(list)
    for r in mixed.collect():
        found[r["doc_id"]].append(r["mix_shard"])
    assert {k: sorted(v) for k, v in found.items()} == plan


def test_odd_rows(repeated_docs, no_docs):
    assert plan_mix(repeated_docs).count() == repeated_docs.select("doc_id").distinct().count()
    assert mix(repeated_docs).count() > 0
    assert mix(no_docs).collect() == []


def test_a_long_document_does_not_end_the_last_pass(spark):
    """Made-up texts: whatever the order, the short ones fill what the long one leaves."""
    docs = spark.createDataFrame([(i, "w " * (6000 if i < 300 and i % 30 == 0 else 10 + i % 7), "ab"[i >= 300]) for i in range(600)],
                                 "doc_id long, text string, source string")
    for seed in range(2):
        rows = plan_mix(docs, weights=(21, 1), seed=seed, block_words=64, shard_words=2000).collect()
        for own in ([r for r in rows if r["doc_id"] < 300], [r for r in rows if r["doc_id"] >= 300]):
            assert sum(r["size"] * len(r["shards"]) for r in own) == pytest.approx(own[0]["target"], abs=10)
            assert max(len(r["shards"]) for r in own) - min(len(r["shards"]) for r in own) <= 1


def test_gaps_are_filled_in_order(spark):
    rng = np.random.default_rng(3)
    rows = [(i % 2, int(h), j, int(n)) for j, (i, h, n) in enumerate(
        zip(range(400), rng.integers(-2 ** 63, 2 ** 63 - 1, 400), rng.integers(0, 300, 400)))]
    taken, left = fill_gaps(spark.createDataFrame(rows, "number int, order long, before long, size long"),
                            {0: 2000.5, 1: 0.0}, at_once=20)
    gap, expected = 2000.5, {}
    for number, _, before, size in sorted(rows, key=lambda r: r[1]):
        if number == 0 and 0 < size <= gap:
            expected[before] = gap
            gap -= size
    assert {r["before"]: r["gap"] for r in taken.collect()} == expected and left == {0: gap, 1: 0.0}

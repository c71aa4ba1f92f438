from __future__ import annotations

import numpy as np

from fleetshift.llm.neighbours import nearest


def test_finds_nearly_all_true_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:400] = vectors[7]  # a very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0]),
           (None, [1.0] * 16), rows[0]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest(frame, frame.where("vec_id % 50 = 0"), shard_rows=1000).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    exact = vectors.astype(np.float64)
    hits = 0
    assert sorted(found) == list(range(0, 3000, 50))
    for query, rows in found.items():
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(3000), distance)).tolist() if i != query][:10]
        assert [r for r, _, _ in rows] == list(range(1, 11))
        assert np.allclose([s for _, _, s in rows], distance[[i for _, i, _ in rows]], rtol=1e-12)
        hits += len(set(order) & {i for _, i, _ in rows})
    assert hits >= 0.95 * 10 * len(found)
    assert [i for _, i, _ in found[200]] == [7, *range(100, 109)]


def test_few_and_no_rows(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r["query_id"], r["vec_id"]) for r in nearest(frame, frame).orderBy("query_id").collect()] == [(0, 1), (1, 0)]
    assert nearest(frame.limit(0), frame.limit(0)).collect() == []

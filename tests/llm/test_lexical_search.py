from __future__ import annotations

import math
import re
from collections import Counter

from fleetshift.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_search(docs, item, k=10):
    """Scores of all documents, one by one."""
    found = [(i, Counter(TERM.findall(lower(t)))) for i, t in docs]
    found = [(i, c) for i, c in found if c]
    length = sum(c.total() for _, c in found)
    ranked = []
    for i, c in found:
        m = 100 - 75 + 75 * c.total() * len(found) // length
        score = 0
        for term in TERM.findall(lower(item)):
            df = sum(term in other for _, other in found)
            weight = math.floor(1000 * math.log((2 * len(found) + 2) / (2 * df + 1)))
            score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * m))
        if score > 0:
            ranked.append((-score, math.inf if i is None else i, i))
    return [(rank, i, -score) for rank, (score, _, i) in enumerate(sorted(ranked)[:k], 1)]


def test_equals_scoring_every_document(spark, repeated_docs):
    """In few coordinates many terms collide; small slices and blocks make thresholds carry over."""
    texts = [(r["doc_id"], r["text"]) for r in repeated_docs.collect()]
    asked = [t for _, t in texts if t][5:60:3] + ["", None, "nowhere", "read read MORE É more on our pages"]
    queries = spark.createDataFrame([*enumerate(asked), (0, asked[0])], "item_id int, text string")
    kept = lexical_search.COORDINATES, lexical_search.SLICE, lexical_search.BLOCK
    try:
        for lexical_search.COORDINATES, lexical_search.SLICE, lexical_search.BLOCK in (kept, (7, 20, 3)):
            found = lexical_search.search(repeated_docs, queries, at_once=9).collect()
            for i, item in enumerate(asked):
                assert sorted((r["rank"], r["doc_id"], r["score"]) for r in found if r["item_id"] == i) \
                    == plain_search(texts, item)
    finally:
        lexical_search.COORDINATES, lexical_search.SLICE, lexical_search.BLOCK = kept


def test_no_rows(no_docs, odd_docs):
    queries = odd_docs.selectExpr("doc_id item_id", "text")
    assert lexical_search.search(no_docs, queries).collect() == []
    assert lexical_search.search(odd_docs, queries.limit(0)).collect() == []

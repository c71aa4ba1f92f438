from __future__ import annotations

import math
import random
import re
import tempfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetshift.llm import katz
from fleetshift.llm.katz import END, held_out, pair_probability, score, train


def folder():
    return tempfile.mkdtemp(prefix="run-katz-") + "/model"


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_probabilities_after_each_word_add_up_to_one(odd_docs):
    model = train(odd_docs, folder())
    words = [r["word"] for r in model.words.select("word").collect()]
    before = [END, 12345, *(r["before"] for r in model.weights.orderBy("before").limit(40).collect())]
    every = (odd_docs.sparkSession.createDataFrame([(b,) for b in before], "before long")
             .withColumn("word", F.explode(F.array(*map(F.lit, [*words, 777])))))
    sums = pair_probability(model, every).groupBy("before").agg(F.sum("probability"), F.min("probability")).collect()
    assert all(total == pytest.approx(1, abs=1e-9) and least > 0 for _, total, least in sums)


def test_scores(odd_docs):
    docs = odd_docs.withColumn("held_out", held_out(F.col("doc_id")))
    texts = {r["doc_id"]: r for r in docs.collect()}
    counts = Counter(w for r in texts.values() if not r["held_out"] for w in tokens(r["text"]))
    model = train(docs.where(~F.col("held_out")), folder())
    assert (model.tokens, model.distinct) == (sum(counts.values()), len(counts))
    rows = score(docs, model).collect()
    assert len(rows) == len(texts) and rows[0].asDict().keys() >= set(odd_docs.columns)
    room = model.tokens + 0.5 * (model.distinct + 1)
    for r in rows:
        own = tokens(r["text"])
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(w in counts for w in own))
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / room) for w in own))
    unseen = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)


def test_odd_rows(repeated_docs, no_docs):
    model = train(no_docs, folder())
    assert score(repeated_docs, model).where("score <= 0").count() == repeated_docs.count()
    assert score(no_docs, model).collect() == []


def test_unknown_words_count_where_all_words_are_frequent(spark):
    docs = spark.createDataFrame([("one text of copies",)] * 9, "text string")
    model = train(docs, folder())
    assert model.unknown == pytest.approx(1 / (9 * 5 + 1))
    known, unknown = [score(spark.createDataFrame([(t,)], "text string"), model).first()["score"]
                      for t in ("copies", "copies never seen")]
    assert unknown < known - 2


@pytest.mark.parametrize("frequent", [0, 5, 1 << 20])
def test_scores_add_up_over_pairs_of_frequent_and_rare_words(spark, monkeypatch, frequent):
    monkeypatch.setattr(katz, "FREQUENT", frequent)
    pick = random.Random(3)
    texts = [" ".join(f"w{int(pick.paretovariate(0.7)) % 60}" for _ in range(pick.randrange(30))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = train(docs.where("doc_id < 40"), folder())
    pairs = [(i, a, b) for i, t in enumerate(texts)
             for words in [[katz.xxhash.xxh3_64_intdigest(w.encode()) - 2 ** 63 for w in t.split()]]
             for a, b in zip([END, *words], [*words, END])]
    single = pair_probability(model, spark.createDataFrame(pairs, "doc_id long, before long, word long"))
    expected = {r[0]: r[1:] for r in single.groupBy("doc_id").agg(
        F.count("*"), F.count("known"), F.sum(F.log10("probability"))).collect()}
    rows = score(docs, model).collect()
    assert len(rows) == 60
    assert all((r["n_tokens"], r["n_known"], r["score"]) == pytest.approx(expected[r["doc_id"]]) for r in rows)


def test_the_model_takes_few_bytes_for_each_word(spark):
    pick = random.Random(4)
    texts = [(" ".join(f"w{int(pick.paretovariate(0.5)) % 5000}" for _ in range(1000)),) for _ in range(200)]
    target = folder()
    train(spark.createDataFrame(texts, "text string"), target)
    assert sum(f.stat().st_size for f in Path(target).rglob("*.parquet")) < 6 * 200_000

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetshift.llm import toxicity


@pytest.fixture(scope="module")
def marked_docs(spark):
    """Made-up texts; a quarter holds made-up insults, and only some of these are labelled."""
    rng = random.Random(3)
    common = ["".join(rng.choices("aeioustrn", k=rng.randint(2, 8))) for _ in range(400)]
    insults = ["zorgling", "zorgface", "zorgbrain", "blixhead", "Blixnose"]
    rows = []
    for i in range(3000):
        text, toxic = rng.choices(common, k=rng.randint(30, 200)), rng.random() < 0.25
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(insults) + rng.choice(["", "!", ","])
        rows.append((i, " ".join(text), int(toxic), i % 3 == 0))
    return spark.createDataFrame(rows, "doc_id long, text string, truth int, labelled boolean").repartition(5).cache()


def test_finds_held_out_toxic_texts(marked_docs):
    seen = marked_docs.where(~toxicity.held_out(F.col("doc_id")))
    labels = seen.where("labelled").selectExpr("doc_id", "truth toxic")
    models = toxicity.train(seen, labels, classifiers=2, most_toxic=100, most_unlabelled=900)
    assert len(models) == 2
    rows = toxicity.score(marked_docs.where(toxicity.held_out(F.col("doc_id"))), models).collect()
    truth, found = (np.array([r[c] for r in rows]) for c in ("truth", "toxicity"))
    assert (found[truth == 1] >= 0.3).mean() > 0.95 and (found[truth == 0] >= 0.3).mean() < 0.05
    assert toxicity.score(marked_docs.limit(1).selectExpr("'so zorgmouth' text"), models).first()["toxicity"] > 0.3


def test_the_risk_corrects_for_toxic_texts_among_the_unlabelled():
    """Half of the unlabelled texts are toxic; taken for negatives, they would pull scores to a half."""
    toxic, other = [{b"vile"}] * 50, [{b"kind"}] * 50
    model = toxicity.fit(toxic, toxic + other, prior=0.5, steps=400)
    odds = model.bias + sum(model.weights.get(p, 0) for p in toxicity.parts(b"vile"))
    assert odds > 2 and model.bias < -2


def test_odd_rows(repeated_docs, no_docs, spark):
    labels = repeated_docs.selectExpr("doc_id", "cast(doc_id % 5 = 0 as int) toxic")
    rows = toxicity.score(repeated_docs.withColumn("toxicity", F.lit("own")),
                          toxicity.train(repeated_docs, labels)).collect()
    assert len(rows) == repeated_docs.count() and all(0 <= r["toxicity"] <= 1 for r in rows)
    none = toxicity.train(repeated_docs, labels.limit(0))
    assert all(r["toxicity"] == pytest.approx(1e-4) for r in toxicity.score(repeated_docs, none).collect())
    assert toxicity.score(no_docs, toxicity.train(no_docs, labels)).collect() == []

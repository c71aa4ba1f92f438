"""Small made-up documents, with odd rows, for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, shards string, key string"


def made_up_texts(n: int, seed: int = 1) -> list[str | None]:
    """Invented texts: short and long ones, copies, near copies, shared lines, odd characters."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(300)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "x y z\u001fq", "Ends. " * 40,
                               "Don't stop'. \u039f\u03a3. x\u0338. \u226e> a.b., 12.5% <|endoftext|> y<|endoftext|>. \u00c9, ..."]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.2:
            texts.append(rng.choice(texts))
        elif kind < 0.3:
            near = (rng.choice(texts) or "a b").split(" ")
            near[rng.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
        else:
            lines = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 9))]
            texts.append("\n".join([*lines, "read more on our pages"][: rng.randint(1, 10)]))
    texts.append(" ".join(rng.choices(words, k=9000)))
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with NULLs in every column but the id, and columns whose names operators use."""
    rows = [(i, t, None if i % 11 == 0 else f"s{min(i % 40, 12)}", "own", None)
            for i, t in enumerate(made_up_texts(250))]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def repeated_docs(odd_docs):
    """The same with repeated rows and rows without an id."""
    extra = odd_docs.where("doc_id < 30")
    return odd_docs.unionByName(extra).unionByName(
        extra.selectExpr("cast(null as long) doc_id", "text", "source", "shards", "key")).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

"""Every stage of the corpus pipeline on odd documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")
CLASHES = ["_host", "_rate", "_cut", "_doc", "kept", "n_words", "n_removed_lines", "shards", "Source Columns", "a.b"]


@pytest.fixture(scope="module")
def clashing(repeated_docs):
    """Documents whose other columns bear names that operators use, each holding the document's id."""
    docs = repeated_docs.select("doc_id", "text", "source")
    return docs.select("*", *[F.col("doc_id").alias(c) for c in CLASHES]).cache()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_all_columns(spark, clashing, name, stage):
    found = stage(spark, clashing, "")
    assert found.columns == clashing.columns
    rows = found.collect()
    assert rows and all(r[c] == r["doc_id"] for r in rows for c in CLASHES)
    known = {r["doc_id"] for r in clashing.collect()}
    assert {r["doc_id"] for r in rows} <= known
    assert stage(spark, clashing.limit(0), "").collect() == []


def test_the_last_stage_packs_every_document(spark, clashing):
    rows = corpus_pipeline.STAGES[-1][1](spark, clashing, "").collect()
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in clashing.collect()}

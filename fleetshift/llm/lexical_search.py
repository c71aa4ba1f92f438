"""Ranked lexical search for a set of queries over all documents.

Each document's impacts, one for each of its terms, fold into a short sketch:
terms are hashed to coordinates, and a coordinate keeps the greatest impact.
Looking up a query's terms in the sketch gives an upper bound of its score, for
a whole batch of documents and queries by one matrix product.  Documents are
then scored exactly in descending order of their bounds, until no bound
reaches the worst of the best scores found so far.  The result is exact.

Every task reads its own part of the index and returns its best documents
for each query; the best of these are the answer.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import cut_lineage

# A to Z in lower case; digits, letters and all other characters beyond ASCII belong to terms.
TERM_BYTES = bytes(b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
                   for b in range(256))
WEIGHT_UNIT, IMPACT_UNIT, LENGTH_PERCENT = 1000, 1_000_000_000, 75
COORDINATES = 1024
SLICE = 1024          # documents that are bounded together
BLOCK = 64            # documents that are scored together
NO_ID = np.iinfo(np.int64).max


def terms(text: str | bytes | None) -> list[bytes]:
    """All terms of a whole text, in order."""
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(TERM_BYTES).split()


def index(docs: DataFrame, vocabulary: dict[bytes, int], key: str, text: str) -> DataFrame:
    """Per document: its number of terms, and how often it has each term of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, numbers, counts = [], [0], [], []
            for value in batch.column(1).cast(pa.large_binary()):
                words = terms(value.as_py())
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                for number in sorted(found):
                    numbers.append(number)
                    counts.append(found[number])
                ends.append(len(numbers))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(numbers, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<long>")


class Best:
    """The best documents of one query so far: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """A document needs this score to enter; ties enter by their ids."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.k]
        order = order[scores[order] > 0]
        self.scores, self.ids = scores[order], ids[order]


def best_documents(batches: Iterator[pa.RecordBatch], queries: list[dict[int, int]], weights: np.ndarray, docs: int,
                   length: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` documents of all batches for each query (term number to times asked)."""
    size = len(weights)
    place = np.arange(size, dtype=np.int64) * 2654435761 % (1 << 32) * COORDINATES >> 32
    asked = [(np.array(sorted(q), np.int64), np.array([q[t] for t in sorted(q)], np.int64)) for q in queries]
    asked = [(t, n * weights[t]) for t, n in asked]
    lookup = np.zeros((COORDINATES, len(queries)))
    for i, (numbers, factors) in enumerate(asked):
        np.add.at(lookup[:, i], place[numbers], factors)
    best = [Best(k) for _ in queries]
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            part = batch.slice(start, SLICE)
            ids = part.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            spread = [25 + LENGTH_PERCENT * n * docs // length for n in part.column(1).to_pylist()]
            row = np.repeat(np.arange(len(ids)), part.column(2).value_lengths().to_numpy())
            found = part.column(2).flatten().to_numpy().astype(np.int64)
            times = part.column(3).flatten().to_numpy()
            impact = IMPACT_UNIT * times // (1000 * times + 8 * np.array(spread, np.int64)[row])
            sketch = np.zeros(len(ids) * COORDINATES, np.int64)
            np.maximum.at(sketch, row * COORDINATES + place[found], impact)
            # whole numbers far below 2^53, so this product of doubles is exact
            bounds = sketch.reshape(len(ids), COORDINATES).astype(float) @ lookup
            keys = np.append(row * size + found, NO_ID)
            impact = np.append(impact, 0)
            for i in np.flatnonzero(bounds.max(axis=0) >= [b.least() for b in best]):
                numbers, factors = asked[i]
                likely = np.flatnonzero(bounds[:, i] >= best[i].least())
                likely = likely[np.argsort(-bounds[likely, i], kind="stable")]
                for at in range(0, len(likely), BLOCK):
                    rows = likely[at:at + BLOCK]
                    if bounds[rows[0], i] < best[i].least():
                        break
                    wanted = rows[:, None] * size + numbers
                    hit = np.searchsorted(keys, wanted)
                    scores = np.where(keys[hit] == wanted, impact[hit], 0) @ factors
                    best[i].add(scores, ids[rows])
    total = [len(b.ids) for b in best]
    ids = np.concatenate([b.ids for b in best]) if best else np.zeros(0, np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(np.arange(len(best)), total), pa.int32()), pa.array(ids, pa.int64(), mask=ids == NO_ID),
         pa.array(np.concatenate([b.scores for b in best]) if best else ids, pa.int64())], ["_query", "doc_id", "score"])


def search(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text", at_once: int = 2000) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query, equal ones by ascending id.

    Returns the query's key, rank, doc_id and score.  A score sums over the query's terms,
    repeats included, the term's weight times its impact in the document: whole numbers that
    grow with the term's rarity and frequency and shrink with the document's length.

    About ``at_once`` queries are answered in one pass over the documents.  Repeated queries are
    answered once; those with one key but different texts each get their own ranks.  NULL texts
    have no terms, repeated documents are ranked one by one, and documents without an id come
    last among equals.  Ids are whole numbers.
    """
    asked = queries.select(F.col(query_key).alias("_key"), F.col(query_text).alias("_text")).distinct()
    passes = max(1, math.ceil(asked.count() / at_once))
    found = []
    for number in range(passes):
        items = [(row["_key"], terms(row["_text"])) for row in
                 asked.where(F.pmod(F.xxhash64("_key", "_text"), F.lit(passes)) == number).collect()]
        vocabulary = {t: i for i, t in enumerate(sorted({t for _, words in items for t in words}))}
        found.append(_search(docs, [name for name, _ in items], [Counter(vocabulary[t] for t in words) for _, words in items],
                             vocabulary, k, key, text, queries.schema[query_key].dataType.simpleString())
                     .withColumnRenamed("_key", query_key))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _search(docs: DataFrame, names: list, queries: list[Counter], vocabulary: dict[bytes, int], k: int, key: str,
            text: str, key_type: str) -> DataFrame:
    spark = docs.sparkSession
    counted = cut_lineage(index(docs, vocabulary, key, text))
    n, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, documents in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = documents
    weights = np.array([math.floor(WEIGHT_UNIT * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    local = counted.mapInArrow(lambda batches: best_documents(batches, queries, weights, n, max(length, 1), k),
                               "_query int, doc_id long, score long")
    order = Window.partitionBy("_query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    keys = spark.createDataFrame(list(enumerate(names)), f"_query int, _key {key_type}")
    return (local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(keys), "_query").select("_key", "rank", "doc_id", "score"))

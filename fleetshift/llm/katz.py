"""A Katz backoff language model of word pairs.

Counts of words and word pairs are discounted by Good-Turing's estimate.  A pair
that was seen takes its discounted share of its first word's count.  What the
discounts leave goes to unseen pairs, by the probability of their second word
alone, with a backoff weight that makes the probabilities of all words after a
given one add up to exactly one.

There are nearly as many pairs as words, so they travel packed: the pairs of a
million words or more at a time are split into parts, and frequent words go as
short numbers.  All pairs that end in a rare word share a part, which therefore
knows how often the word occurs.  Pairs that end in a frequent word are spread over all
parts; every task knows the counts of these words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = xxhash.xxh3_64_intdigest(b"\n") - 2 ** 63  # no word holds a line end
RELIABLE = 5             # counts above this one are not discounted
FREQUENT = 1 << 20       # number of words that every task knows
RUN_WORDS = 3 << 19      # words packed at a time
PART_WORDS = 1 << 24     # training words for each part of the pairs, at least
MIX = np.uint64(0x9E3779B97F4A7C15)
PACKED = "part int, model boolean, size long, data binary"
PACKED_ROW = pa.schema([("part", pa.int32()), ("model", pa.bool_()), ("size", pa.int64()), ("data", pa.binary())])
SCORES = ["n_tokens", "n_known", "base_score", "score"]
SCORED = ("row long, n_tokens long, n_known long, base_score double, score double, "
          "before long, seen boolean")
SCORED_NAMES = ["row", *SCORES, "before", "seen"]


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of about ``RUN_WORDS`` words: hashes of distinct words, and each word's place there and row.

    Words are in lower case.  The end of a text is a word, at place 0.
    """
    def run():
        hashes = np.array([END, *(xxhash.xxh3_64_intdigest(w) - 2 ** 63 for w in numbers)], np.int64)
        return hashes, np.concatenate(words), np.repeat(np.array(rows, np.int64), [len(w) for w in words])

    rows, words, numbers, size = [], [], defaultdict(count(1).__next__), 0
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            keys, texts = batch.slice(at, 500).columns
            for row, data in zip(keys.to_pylist(), texts.cast(pa.large_binary())):
                text = (data.as_py() or b"").lower().split()
                rows.append(row)
                words.append(np.array([*map(numbers.__getitem__, text), 0], np.int32))
                size += len(text) + 1
                if size >= RUN_WORDS:
                    yield run()
                    rows, words, numbers, size = [], [], defaultdict(count(1).__next__), 0
    if rows:
        yield run()


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """``word`` (its hash) and ``times`` for every word of all texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, words, _ in runs(batches):
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.bincount(words))], ["word", "times"])

    return docs.select("row", text).mapInArrow(counted, "word long, times long").groupBy("word").agg(
        F.sum("times").alias("times"))


def find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of numbers in a sorted array, and whether they are there; else the place is 0."""
    at = np.searchsorted(values, wanted)
    there = (at < len(values)) & (np.append(values, values[:1] if len(values) else 0)[at] == wanted)
    return np.where(there, at, 0), there


def pack(*columns: np.ndarray) -> bytes:
    """64-bit numbers byte by byte: first all lowest bytes, and so on, which compresses well."""
    data = np.concatenate(columns).view(np.uint8).reshape(-1, 8).T.tobytes()
    return pa.compress(data, codec="zstd", asbytes=True)


def unpack(size: int, data: bytes) -> np.ndarray:
    """The three packed columns of ``size`` pairs."""
    data = pa.decompress(data, size * 24, codec="zstd")
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).reshape(3, size)


@dataclass
class Frequent:
    """The most frequent words, the first one first: their hashes and counts, each followed by a 0."""

    hashes: np.ndarray
    times: np.ndarray

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """The rank of frequent words, and the hash of others."""
        order = np.argsort(self.hashes[:-1])
        at, there = find(self.hashes[order], hashes)
        return np.where(there, order[at] if len(order) else 0, hashes).view(np.uint64)

    def has(self, codes: np.ndarray) -> np.ndarray:
        return codes < np.uint64(len(self.times) - 1)

    def ranks(self, codes: np.ndarray) -> np.ndarray:
        """Places of frequent words; for others that of the last 0."""
        return np.where(self.has(codes), codes, np.uint64(len(self.times) - 1)).astype(np.int64)

    def words(self, codes: np.ndarray) -> np.ndarray:
        """The hashes behind codes."""
        return np.where(self.has(codes), self.hashes[self.ranks(codes)], codes.view(np.int64))

    def word_times(self, codes: np.ndarray, rare: np.ndarray, rare_times: np.ndarray) -> np.ndarray:
        """Training counts of words, given those of the rare ones in a part."""
        times, others = self.times[self.ranks(codes)], np.flatnonzero(~self.has(codes))
        at, there = find(rare, codes[others])
        times[others[there]] = rare_times[at[there]]
        return times


def packed_pairs(docs: DataFrame, text: str, frequent: Frequent, parts: int, distinct: bool) -> DataFrame:
    """All word pairs of the texts by part, each with its row, or distinct ones with their number of times."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, words, rows in runs(batches):
            pairs = np.append(0, words[:-1]) * len(hashes) + words
            if distinct:
                pairs, third = np.unique(pairs, return_counts=True)
            else:
                order = np.argsort(pairs)
                pairs, third = pairs[order], rows[order]
            codes = frequent.codes(hashes)
            before, word = (codes[at] for at in np.divmod(pairs, len(hashes)))
            mixed = (np.where(frequent.has(word), before * MIX, 0).astype(np.uint64) + word) * MIX
            part = (mixed >> np.uint64(33)).astype(np.int64) % parts
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            for i in np.flatnonzero(np.diff(ends)):
                at = order[ends[i]:ends[i + 1]]
                yield pa.RecordBatch.from_pylist([{
                    "part": int(i), "model": distinct, "size": len(at),
                    "data": pack(before[at], word[at], third[at].view(np.uint64))}], PACKED_ROW)

    return docs.select("row", text).mapInArrow(packed, PACKED)


def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict]]]:
    """The packed rows of each part; they arrive in order."""
    return groupby((r for b in batches for at in range(b.num_rows) for r in b.slice(at, 1).to_pylist()),
                   key=lambda r: r["part"])


def added(pairs: list[np.ndarray]) -> np.ndarray:
    """Distinct pairs in the order of their keys, with their times added up."""
    found = np.concatenate(pairs, axis=1)
    keys = pair_keys(found)
    order = np.argsort(keys)
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
    return np.stack([*found[:2, order[first]], np.add.reduceat(found[2, order], first)])


def pair_keys(pairs: np.ndarray) -> np.ndarray:
    return pairs[0] * MIX + pairs[1]


def rare_words(pairs: np.ndarray, frequent: Frequent) -> tuple[np.ndarray, np.ndarray]:
    """Rare words of a part and their training counts."""
    rare = pairs[1:, ~frequent.has(pairs[1])]
    words, at = np.unique(rare[0], return_inverse=True)
    return words, np.bincount(at, rare[1], len(words)).astype(np.int64)


def counted_pairs(packed: DataFrame, parts: int) -> DataFrame:
    """Add up the pairs of each part."""
    def count_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in by_part(batches):
            found, size = [], 0
            for row in rows:
                found.append(unpack(row["size"], row["data"]))
                size += row["size"]
                if size > found[0].shape[1] + max(found[0].shape[1] // 2, RUN_WORDS):
                    found = [added(found)]
                    size = found[0].shape[1]
            pairs = added(found)
            yield pa.RecordBatch.from_pylist([{
                "part": part, "model": True, "size": pairs.shape[1], "data": pack(*pairs)}], PACKED_ROW)

    return packed.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(count_part, PACKED)


def discounts(seen: dict[int, int]) -> list[float]:
    """Good-Turing factors for counts of 1 to ``RELIABLE``, in Katz's form, from the number of each count.

    Where a corpus has too few words for the estimate to lie between 0 and 1,
    half an occurrence is taken from each count instead.
    """
    n = [seen.get(r, 0) for r in range(RELIABLE + 2)]
    if all(n[1:]):
        top = (RELIABLE + 1) * n[-1] / n[1]
        found = [((r + 1) * n[r + 1] / n[r] / r - top) / (1 - top) if top < 1 else 0.0
                 for r in range(1, RELIABLE + 1)]
        if all(0 < d < 1 for d in found):
            return found
    return [1 - 0.5 / r for r in range(1, RELIABLE + 1)]


def discounted(times: np.ndarray, factors: list[float]) -> np.ndarray:
    """Discounted counts."""
    return times * np.array([0.0, *factors, 1.0])[np.minimum(times, RELIABLE + 1).astype(np.int64)]


def discounted_times(factors: list[float]) -> Column:
    """The discounted count of column ``times``."""
    return F.col("times") * F.coalesce(
        F.try_element_at(F.array(*map(F.lit, factors)), F.least("times", F.lit(RELIABLE + 1)).cast("int")),
        F.lit(1.0))


@dataclass
class Model:
    """``words`` (word, times, share), ``weights`` (before, all, weight) and the packed pairs."""

    words: DataFrame
    weights: DataFrame
    packed: DataFrame
    parts: int
    frequent: Frequent
    word_factors: list[float]
    pair_factors: list[float]
    tokens: int
    distinct: int
    room: int
    unknown: float  # probability of all words not met in training together

    @property
    def pairs(self) -> DataFrame:
        """``before``, ``word`` and ``share`` of every pair."""
        frequent, factors = self.frequent, self.pair_factors

        def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, rows in by_part(batches):
                for row in rows:
                    before, word, times = unpack(row["size"], row["data"])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in (frequent.words(before), frequent.words(word), discounted(times, factors))],
                        ["before", "word", "kept"])

        return self.packed.mapInArrow(unpacked, "before long, word long, kept double").join(
            self.weights, "before").select("before", "word", (F.col("kept") / F.col("all")).alias("share"))


def train(docs: DataFrame, folder: str, text: str = "text") -> Model:
    """Learn the model from all texts and write its tables under ``folder``."""
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    docs = docs.withColumn("row", F.lit(0).cast("long"))
    words = stored(word_counts(docs, text), "word_counts")
    total = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    tokens, distinct = int(total[0]), int(total[1])
    word_factors = discounts({r[0]: r[1] for r in words.where(F.col("times") <= RELIABLE + 1)
                              .groupBy("times").count().collect()})
    words = words.withColumn("kept", discounted_times(word_factors))
    # Where no count is discounted, one occurrence more leaves room for unknown words.
    kept = words.agg(F.sum("kept")).first()[0] or 0.0
    room = tokens + int(kept > tokens - 1e-9)
    words = words.select("word", "times", (F.col("kept") / max(room, 1)).alias("share"))
    top = words.orderBy(F.desc("times"), "word").limit(FREQUENT).select("word", "times").toArrow()
    frequent = Frequent(*(np.append(top[c].to_numpy(), 0) for c in ("word", "times")))

    parts = max(24, tokens // PART_WORDS)
    packed = stored(counted_pairs(packed_pairs(docs, text, frequent, parts, True), parts), "pairs")

    def times_of_times(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in by_part(batches):
            for row in rows:
                times, n = np.unique(unpack(row["size"], row["data"])[2], return_counts=True)
                least = times <= RELIABLE + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(times[least].astype(np.int64)), pa.array(n[least])], ["times", "n"])

    pair_factors = discounts({r[0]: r[1] for r in packed.mapInArrow(times_of_times, "times long, n long")
                              .groupBy("times").agg(F.sum("n")).collect()})

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in by_part(batches):
            for row in rows:
                pairs = unpack(row["size"], row["data"])
                share = discounted(frequent.word_times(pairs[1], *rare_words(pairs, frequent)), word_factors) / room
                before, at = np.unique(pairs[0], return_inverse=True)
                sums = [np.bincount(at, c) for c in (pairs[2], discounted(pairs[2], pair_factors), share)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (frequent.words(before), sums[0].astype(np.int64), *sums[1:])],
                    ["before", "all", "kept", "known"])

    sums = packed.mapInArrow(contexts, "before long, all long, kept double, known double").groupBy("before").agg(
        *(F.sum(c).alias(c) for c in ("all", "kept", "known")))
    # Where no count of a context is discounted, one occurrence more leaves room for unseen words.
    sums = sums.withColumn("all", F.col("all") + (F.col("kept") > F.col("all") - 1e-9).cast("int"))
    weights = stored(sums.select("before", "all", (
        (1 - F.col("kept") / F.col("all")) / (1 - F.col("known"))).alias("weight")), "weights")
    return Model(words, weights, packed, parts, frequent, word_factors, pair_factors, tokens, distinct, room,
                 1 - kept / max(room, 1))


def pair_probability(model: Model, pairs: DataFrame) -> DataFrame:
    """Add ``known`` (training count of the word) and ``probability`` of the word after ``before``."""
    words = model.words.select("word", F.col("times").alias("known"), F.col("share").alias("alone"))
    seen = model.pairs.withColumnRenamed("share", "together")
    return (pairs.join(seen, ["before", "word"], "left").join(words, "word", "left")
            .join(model.weights.select("before", "weight"), "before", "left")
            .withColumn("probability", F.coalesce(
                "together", F.coalesce("weight", F.lit(1.0)) * F.coalesce("alone", F.lit(model.unknown))))
            .drop("together", "alone", "weight"))


def pair_scores(model: Model, packed: DataFrame) -> DataFrame:
    """Sums over the pairs of each row in each part.

    Pairs after a rare word lack that word's part of the score; they follow one by one, with ``before``.
    """
    frequent, word_factors, pair_factors = model.frequent, model.word_factors, model.pair_factors
    room, rest, unknown = model.room, model.tokens + 0.5 * (model.distinct + 1), model.unknown
    top = (model.words.orderBy(F.desc("times"), "word").limit(FREQUENT)
           .join(model.weights, F.col("word") == F.col("before")).select("before", "all", "weight").toArrow())
    # What a frequent word adds to the score of an unseen pair after it, and of a seen one; others add nothing here.
    after = np.zeros((2, len(frequent.times)))
    after[:, frequent.codes(top["before"].to_numpy()).astype(np.int64)] = np.log10(
        [top["weight"].to_numpy(), 1 / top["all"].to_numpy()])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in by_part(batches):
            pairs = np.zeros((3, 0), np.uint64)
            keys, rare = pair_keys(pairs), rare_words(pairs, frequent)
            for row in rows:
                found = unpack(row["size"], row["data"])
                if row["model"]:
                    pairs = found
                    keys, rare = pair_keys(pairs), rare_words(pairs, frequent)
                    continue
                at, seen = find(keys, pair_keys(found))
                known = frequent.word_times(found[1], *rare)
                together = discounted(np.append(pairs[2], np.uint64(1))[at], pair_factors)
                alone = np.where(known > 0, discounted(known, word_factors) / max(room, 1), unknown)
                score = np.log10(np.where(seen, together, alone)) + after[seen.astype(int), frequent.ranks(found[0])]
                ids, at = np.unique(found[2].view(np.int64), return_inverse=True)
                sums = [np.bincount(at, c) for c in (np.ones(len(at)), known > 0, np.log10((known + 0.5) / rest), score)]
                n = len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), *(pa.array(c.astype(np.int64)) for c in sums[:2]), *map(pa.array, sums[2:]),
                     pa.nulls(n, pa.int64()), pa.nulls(n, pa.bool_())], SCORED_NAMES)
                single = ~frequent.has(found[0])
                n = int(single.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[2, single].view(np.int64)), *[pa.nulls(n, pa.int64())] * 2,
                     *[pa.nulls(n, pa.float64())] * 2, pa.array(found[0, single].view(np.int64)), pa.array(seen[single])],
                    SCORED_NAMES)

    return (packed.unionByName(model.packed).repartition(model.parts, "part")
            .sortWithinPartitions("part", F.desc("model")).mapInArrow(scored, SCORED))


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Every row with its columns and its scores, as base-10 logarithms of probabilities.

    Adds ``n_tokens``, ``n_known`` (tokens met in training), ``base_score`` (words
    alone, with half an occurrence added to each) and ``score`` (the model's).
    All words that training did not meet count as one.  A NULL or empty text
    is its end alone.  Repeated rows are scored one by one.
    """
    docs = docs.drop("row", *SCORES).withColumn("row", F.monotonically_increasing_id())
    sums = pair_scores(model, packed_pairs(docs, text, model.frequent, model.parts, False))
    # Rows without a word to look up are spread by their own number, which the second condition keeps from matching.
    weights = model.weights.withColumnRenamed("before", "context")
    after = F.when(F.col("seen"), -F.log10("all")).otherwise(F.log10("weight"))
    sums = sums.join(weights, (F.coalesce("before", "row") == F.col("context")) & F.col("before").isNotNull(), "left")
    sums = sums.withColumn("score", F.coalesce("score", after, F.lit(0.0)))
    return docs.join(sums.groupBy("row").agg(*(F.sum(c).alias(c) for c in SCORES)), "row").drop("row")


def held_out(key: Column) -> Column:
    """A fixed fifth of all documents, by the CRC-32 of their id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 1, F.lit(False))

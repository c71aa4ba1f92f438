"""Mixing sources to target weights.

Every source gets a target number of words.  Its documents are put in random
order, cut into blocks, and drawn pass by pass until the target is met.  A tree
of multivariate hypergeometric draws then splits the block quotas of all
sources among the output shards, as if all drawn blocks had been shuffled and
dealt out, and each shard puts its own rows in random order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import cut_lineage
from .common import running_total, word_count


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Share the sum of ``sizes`` by weight, none above ``most`` times its own size.

    What a source cannot take is shared again among the others by weight.
    """
    targets = [0.0] * len(sizes)
    rest, open_ = float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        rest -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


@lru_cache(maxsize=4096)
def drawn(quotas: tuple[int, ...], blocks: int, seed: tuple[int, ...]) -> np.ndarray:
    """How many of ``blocks`` drawn without replacement come from each source."""
    return np.random.default_rng(seed).multivariate_hypergeometric(quotas, blocks)


class SplittingTree:
    """Deals drawn blocks of several sources out to shards, exactly and at random.

    The root holds every source's quota.  Each node hands its left half of the
    shards as many blocks as they need, drawn without replacement across
    sources, and the rest to its right half.  Nodes draw from a seed of their own,
    so any task finds the shard of a block by itself, and all tasks agree.
    """

    def __init__(self, quotas: Sequence[int], shards: int, seed: int):
        self.quotas, self.shards, self.seed = np.array(quotas, dtype=np.int64), shards, seed
        self.total = int(self.quotas.sum())

    def shard(self, source: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Shard of each source's drawn blocks, numbered from 0 within the source."""
        out = np.zeros(len(source), dtype=np.int32)
        todo = [(0, self.shards, self.quotas, np.arange(len(source)), block)]
        while todo:
            low, high, quotas, rows, place = todo.pop()
            if high - low == 1 or not len(rows):
                out[rows] = low
                continue
            middle = (low + high) // 2
            need = middle * self.total // self.shards - low * self.total // self.shards
            left = drawn(tuple(quotas.tolist()), need, (self.seed, low, high))
            limit = left[source[rows]]
            here = place < limit
            todo.append((low, middle, left, rows[here], place[here]))
            todo.append((middle, high, quotas - left, rows[~here], (place - limit)[~here]))
        return out


def fill_gaps(docs: DataFrame, gaps: dict[int, float], at_once: int = 1000) -> tuple[DataFrame, dict[int, float]]:
    """Take documents in the order of the hash ``order``, each that fits into what is left of its source's gap.

    Returns the documents taken (``number``, ``order``, ``before``, and ``gap``, what
    was missing before each) and what is missing in the end, which is less than
    any document left.  Each round looks at about ``at_once`` documents of a source
    that are short enough, so no source is gathered in one task.
    """
    spark, gaps = docs.sparkSession, dict(gaps)
    rounds = [spark.createDataFrame([], "number int, order long, before long, gap double")]
    seen = dict.fromkeys(gaps, -2 ** 63 - 1)
    while True:
        def fitting(ends: dict[int, int]) -> DataFrame:
            table = spark.createDataFrame([(i, gaps[i], seen[i] + 1, end) for i, end in ends.items()],
                                          "number int, gap double, start long, end long")
            return docs.select("number", "order", "before", "size").join(F.broadcast(table), "number").where(
                (F.col("size") > 0) & (F.col("size") <= F.col("gap")) & F.col("order").between(F.col("start"), F.col("end")))

        top = 2 ** 63 - 1
        counts = fitting({i: top for i, gap in gaps.items() if gap >= 1 and seen[i] < top}).groupBy("number").count().collect()
        if not counts:
            return reduce(DataFrame.unionByName, rounds), gaps
        ends = {i: min(top, seen[i] + 1 + (top - seen[i]) * at_once // n) for i, n in counts}
        start = F.struct(F.first("gap").alias("gap"),
                         F.array().cast("array<struct<order:bigint,before:bigint,gap:double>>").alias("taken"))
        found = cut_lineage(fitting(ends).groupBy("number").agg(
            F.sort_array(F.collect_list(F.struct("order", F.col("before").cast("long").alias("before"), "size"))).alias("docs"),
            start.alias("start")).select("number", F.aggregate("docs", F.col("start"), lambda own, d: F.when(
                d["size"] <= own["gap"], F.struct(
                    (own["gap"] - d["size"]).alias("gap"), F.array_append(own["taken"], F.struct(
                        d["order"].alias("order"), d["before"].alias("before"), own["gap"].alias("gap"))).alias("taken")))
                .otherwise(own)).alias("own")))
        rounds.append(found.select("number", F.inline("own.taken")))
        gaps.update(found.select("number", "own.gap").collect())
        seen.update(ends)


def plan_mix(docs: DataFrame, text: str = "text", source: str = "source", doc: str = "doc_id",
             weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 7,
             block_words: int = 1 << 14, shard_words: int = 1 << 21) -> DataFrame:
    """How often the mix takes each document, and into which shards.

    Sources in code-point order, the missing one last, take ``weights`` in
    turn.  Returns one row per document id: ``doc``, ``size`` (words),
    ``source_size``, ``target`` (words of its source) and ``shards``, the
    shard of each copy taken.  A source's last pass skips documents longer than
    what is missing to the target; when no other is left, the one that comes
    closest to the target may exceed it.
    NULL and empty texts have no words and are taken along with their block.
    Rows that share an id are one document, of the smallest of their sources.
    The driver holds one row per source.
    """
    own = (docs.groupBy(F.col(doc)).agg(F.min(source).alias("source"),
                                        F.sum(word_count(F.col(text))).alias("size")))
    own = cut_lineage(own.withColumn("order", F.xxhash64(F.lit(seed), doc)))
    sources = sorted(own.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                     key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most)
    passes = [int(t // s) if s else 0 for t, s in zip(targets, sizes)]
    rest = [t - p * s for t, p, s in zip(targets, passes, sizes)]
    table = own.sparkSession.createDataFrame(
        [(r["source"], i, r["size"], targets[i], passes[i], rest[i]) for i, r in enumerate(sources)],
        "name string, number int, source_size long, target double, passes int, rest double")
    own = own.join(table, own["source"].eqNullSafe(table["name"])).drop("name", "source")
    own = cut_lineage(running_total(own, "number", F.col("order"), F.col("size"), "before"))

    # The last pass takes documents up to the first that doesn't fit, then all others that do, then the one
    # that best fills the gap.  Broadcast tables have one row per source, like those above, so they are small.
    fits = F.col("before") + F.col("size") <= F.col("rest")
    gaps = dict(own.groupBy("number").agg(F.first("rest") - F.coalesce(
        F.max(F.when(fits, F.col("before") + F.col("size"))), F.lit(0))).collect())
    taken, gaps = fill_gaps(own.where(~fits), gaps)
    own = own.join(taken, ["number", "order", "before"], "left")
    fits = fits | F.col("gap").isNotNull()
    left = own.sparkSession.createDataFrame(list(gaps.items()), "number int, left double")
    miss = F.abs(F.col("left") - F.col("size"))
    closing = (own.where(~fits).join(F.broadcast(left), "number").where(miss < F.col("left")).groupBy("number")
               .agg(F.min(F.struct(miss.alias("miss"), "order", "before")).alias("closing")))
    closes = ((F.col("order") == F.col("closing.order")) & (F.col("before") == F.col("closing.before")))
    own = own.join(F.broadcast(closing), "number", "left").withColumns({
        "copies": F.col("passes") + (fits & (F.col("rest") > 0) | F.coalesce(closes, F.lit(False))).cast("int"),
        "last_before": F.coalesce(F.col("rest") - F.col("gap"), "before").cast("long")})

    blocks = [max(1, math.ceil(s / block_words)) for s in sizes]
    last = [min(b, math.ceil(r / block_words)) for b, r in zip(blocks, rest)]
    quotas = [p * b + x for p, b, x in zip(passes, blocks, last)]
    tree = SplittingTree(quotas, max(1, math.ceil(sum(targets) / shard_words)), seed)
    blocks_of, last_of, passes_of = map(np.array, (blocks, last, passes))

    @F.pandas_udf("array<int>")
    def shards(number: pd.Series, before: pd.Series, last_before: pd.Series, copies: pd.Series) -> pd.Series:
        row = np.repeat(np.arange(len(number)), copies)
        own = number.to_numpy()[row]
        turn = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies).to_numpy()
        block = np.minimum(before.to_numpy()[row] // block_words, blocks_of[own] - 1)
        block = np.where(turn == passes_of[own],
                         np.minimum(last_before.to_numpy()[row] // block_words, last_of[own] - 1), block)
        found = tree.shard(own, turn * blocks_of[own] + block)
        return pd.Series(np.split(found, np.cumsum(copies)[:-1]), dtype=object)

    return own.select(doc, "size", "source_size", "target",
                      shards("number", F.col("before").cast("long"), "last_before", "copies").alias("shards"))


def mix(docs: DataFrame, text: str = "text", source: str = "source", doc: str = "doc_id",
        seed: int = 7, **options) -> DataFrame:
    """The mixed corpus: a row for each copy that the mix takes, in shuffled shards.

    Columns are those of ``docs`` and ``mix_shard``; rows of a shard lie
    together in random order.  See ``plan_mix`` for the rules and options.
    """
    docs = docs.drop("mix_shard", "_doc", "_shards")
    plan = plan_mix(docs, text, source, doc, seed=seed, **options).select(
        F.col(doc).alias("_doc"), F.col("shards").alias("_shards")).where(F.size("_shards") > 0)
    drawn = docs.join(plan, docs[doc].eqNullSafe(plan["_doc"])).select(
        *docs.columns, F.posexplode("_shards").alias("_copy", "mix_shard"))
    return (drawn.repartition("mix_shard")
            .sortWithinPartitions("mix_shard", F.xxhash64(F.lit(seed + 1), doc, "_copy")).drop("_copy"))

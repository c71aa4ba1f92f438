"""Approximate nearest neighbours with a small-world graph per shard.

Vectors are dealt to shards of bounded size.  Each shard builds a hierarchical
navigable small-world graph and stores it as flat arrays.  Queries travel in blocks
to every shard, walk its graph from the top layer down, and the shards' results
are merged by exact distance.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import cut_lineage

INDEX = "shard long, ids binary, vectors binary, width long, levels binary, links binary, degree long"
FOUND = "query_id long, vec_id long, score double"


class Graph:
    """A small-world graph over the rows of a matrix.

    ``levels`` holds each node's top layer.  ``links[layer, node]`` lists its
    neighbours there, padded with -1.
    """

    def __init__(self, vectors: np.ndarray, levels: np.ndarray, degree: int, links: np.ndarray | None = None):
        self.vectors, self.levels, self.degree = vectors, levels, degree
        layers = int(levels.max()) + 1 if len(levels) else 1
        self.links = np.full((layers, len(vectors), 2 * degree), -1, np.int32) if links is None else links
        self.entry = int(levels.argmax()) if links is not None and len(levels) else 0

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int = 12, width: int = 64, seed: int = 1) -> Graph:
        draws = np.random.default_rng(seed).random(len(vectors))
        graph = cls(vectors, (-np.log(1 - draws) / math.log(degree)).astype(np.int32), degree)
        for node in range(1, len(vectors)):
            graph.insert(node, width)
        return graph

    def distances(self, nodes: np.ndarray, vector: np.ndarray) -> np.ndarray:
        gaps = self.vectors[nodes] - vector
        return np.einsum("ij,ij->i", gaps, gaps)

    def walk(self, vector: np.ndarray, layer: int, starts: list[tuple[float, int]], width: int
             ) -> list[tuple[float, int]]:
        """The ``width`` nearest nodes that a best-first walk on one layer meets, nearest first."""
        seen = np.zeros(len(self.vectors), dtype=bool)
        seen[[n for _, n in starts]] = True
        todo, best = list(starts), [(-d, n) for d, n in starts]
        heapq.heapify(todo)
        heapq.heapify(best)
        while todo:
            distance, node = heapq.heappop(todo)
            if len(best) >= width and distance > -best[0][0]:
                break
            near = self.links[layer, node]
            near = near[near >= 0]
            near = near[~seen[near]]
            seen[near] = True
            for d, n in zip(self.distances(near, vector).tolist(), near.tolist()):
                if len(best) < width or d < -best[0][0]:
                    heapq.heappush(todo, (d, n))
                    heapq.heappush(best, (-d, n))
                    if len(best) > width:
                        heapq.heappop(best)
        return sorted((-d, n) for d, n in best)

    def spread(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """Neighbours that are nearer to the node than to each other, then the nearest others."""
        nodes = np.array([n for _, n in found])
        chosen, rest = [], []
        reach = np.full(len(nodes), np.inf)
        for i, (distance, node) in enumerate(found):
            if len(chosen) == most:
                break
            if distance <= reach[i]:
                chosen.append(node)
                reach = np.minimum(reach, self.distances(nodes, self.vectors[node]))
            else:
                rest.append(node)
        return (chosen + rest)[:most]

    def insert(self, node: int, width: int) -> None:
        vector, level, top = self.vectors[node], int(self.levels[node]), int(self.levels[self.entry])
        near = [(float(self.distances(np.array([self.entry]), vector)[0]), self.entry)]
        for layer in range(top, -1, -1):
            near = self.walk(vector, layer, near[:1] if layer >= level else near, 1 if layer > level else width)
            if layer > level:
                continue
            most = self.degree * (1 if layer else 2)
            chosen = self.spread(near, self.degree)
            self.links[layer, node, :len(chosen)] = chosen
            for other in chosen:
                own = self.links[layer, other]
                count = int((own >= 0).sum())
                if count < most:
                    own[count] = node
                    continue
                rivals = np.append(own[:count], node)
                gaps = self.distances(rivals, self.vectors[other])
                order = np.argsort(gaps, kind="stable")
                kept = self.spread(list(zip(gaps[order].tolist(), rivals[order].tolist())), most)
                own[:] = -1
                own[:len(kept)] = kept
        if level > top:
            self.entry = node

    def search(self, vector: np.ndarray, width: int) -> list[int]:
        near = [(float(self.distances(np.array([self.entry]), vector)[0]), self.entry)]
        for layer in range(int(self.levels[self.entry]), -1, -1):
            near = self.walk(vector, layer, near, width if layer == 0 else 1)
        return [n for _, n in near]


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return np.asarray(rows.flatten(), dtype=np.float64).reshape(len(rows), -1)


def build_index(vectors: DataFrame, vector: str, key: str, shard_rows: int) -> DataFrame:
    """One row per shard: its ids and vectors, and its graph as flat arrays.

    Equal vectors are one node of the graph, with all their ids.
    """
    def graph(table: pa.Table) -> pa.Table:
        rows = matrix(table.column("vector"))
        nodes, own = np.unique(rows, axis=0, return_inverse=True)
        order = np.random.default_rng(0).permutation(len(nodes))  # sorted rows would build a poor graph
        built = Graph.build(nodes[order])
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        ids = np.stack([place[own.ravel()], table.column("key").to_numpy()], 1)
        ids = ids[np.lexsort(ids.T[::-1])]
        parts = (ids, built.vectors, built.levels, built.links)
        ids, flat, levels, links = ([np.ascontiguousarray(x).tobytes()] for x in parts)
        return pa.table([table.column("shard")[:1], ids, flat, [rows.shape[1]], levels, links, [built.degree]],
                        [c.split()[0] for c in INDEX.split(", ")])

    shards = max(1, -(-vectors.count() // shard_rows))
    return (vectors.select(F.pmod(F.xxhash64(key), F.lit(shards)).alias("shard"), F.col(key).cast("long").alias("key"),
                           F.col(vector).cast("array<double>").alias("vector"))
            .groupBy("shard").applyInArrow(graph, INDEX))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, vector: str = "embedding", key: str = "vec_id",
            shard_rows: int = 8192, block: int = 4096, width: int = 160) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, nearest first and
    ties by smaller id; a query's own id is left out.  Distances are exact and in
    double precision; which rows are found is approximate (``width`` nodes are
    looked at in each shard).  Rows without an id, and vectors that are NULL, zero, not
    finite or of another length than most, take no part.  Repeated ids count once.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.where(F.col(key).isNotNull() & usable(F.col(vector))).select(key, vector)

    vectors, queries = clean(vectors), clean(queries)
    lengths = vectors.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    same = F.size(vector) == (lengths["n"] if lengths else 0)
    index = cut_lineage(build_index(vectors.where(same), vector, key, shard_rows))
    blocks = max(1, -(-queries.count() // block))

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        if len(index) and len(asked):
            row = index.to_pylist()[0]
            nodes = np.frombuffer(row["vectors"]).reshape(-1, row["width"])
            graph = Graph(nodes, np.frombuffer(row["levels"], np.int32), row["degree"],
                          np.frombuffer(row["links"], np.int32).reshape(-1, len(nodes), 2 * row["degree"]))
            ids = np.frombuffer(row["ids"], np.int64).reshape(-1, 2)
            first = np.searchsorted(ids[:, 0], np.arange(len(nodes) + 1))
            for own, query in zip(asked.column("key").to_pylist(), matrix(asked.column("vector"))):
                found = graph.search(query, max(width, k + 1))
                scores = np.sqrt(((nodes[found] - query) ** 2).sum(axis=1))
                best = [(s, i) for s, n in zip(scores.tolist(), found)
                        for i in ids[first[n]:min(first[n + 1], first[n] + k + 1), 1].tolist() if i != own]
                rows += [(own, i, s) for s, i in sorted(best)[:k]]
        columns = list(zip(*rows)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    asked = queries.where(same).select(
        F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"), F.col(key).cast("long").alias("key"),
        F.col(vector).cast("array<double>").alias("vector"))
    shards = index.agg(F.max("shard")).first()[0] or 0
    every = F.sequence(F.lit(0).cast("long"), F.lit(shards).cast("long"))
    asked = asked.withColumn("shard", F.explode(every))
    each_block = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    found = (index.withColumn("block", F.explode(each_block)).groupBy("shard", "block")
             .cogroup(asked.groupBy("shard", "block")).applyInArrow(search, FOUND)).distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

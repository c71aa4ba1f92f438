"""Balanced shards by vector bin packing.

Documents with the same text form a group.  Groups are placed one by one, large
ones first, each in the shard where the dot product of its size (bytes, tokens,
rows) with the shard's free room is highest.  What is placed is bounded in
number: groups that are small against a shard travel in bundles, and groups that
are large against it are cut into parts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import cut_lineage
from .common import running_total, word_count

SIZES = ["bytes", "tokens", "rows"]


def place(items: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item (rows of sizes), filling all dimensions evenly."""
    shares = items / np.maximum(items.sum(axis=0) / shards, 1)
    room, out = np.ones((shards, items.shape[1])), np.zeros(len(items), dtype=np.int64)
    for i in np.lexsort((np.arange(len(items)), -shares.max(axis=1))):
        out[i] = np.argmax(room @ shares[i])
        room[out[i]] -= shares[i]
    return out


def balance(docs: DataFrame, shards: int = 24, text: str = "text", doc: str = "doc_id",
            grain: int = 256) -> DataFrame:
    """Assign every document to one of ``shards`` shards with near-equal bytes, tokens and rows.

    Returns ``doc``, ``size`` (UTF-8 bytes and 8 for the row), ``text_crc32``,
    ``shard`` and ``slot``, which numbers a shard's rows without gaps.  Equal
    texts stay together unless their group holds more than 1/``grain`` of a
    shard; then it is cut by document id.  At most a few items for each of
    ``shards`` times ``grain`` reach the driver.  A NULL text is an empty one.
    Repeated rows each get a slot of their own.
    """
    text_ = F.coalesce(F.col(text), F.lit(""))
    own = cut_lineage(docs.select(
        F.col(doc), (F.octet_length(text_) + 8).cast("long").alias("size"),
        F.crc32(text_.cast("binary")).alias("text_crc32"), F.xxhash64(text_).alias("group"),
        word_count(text_).alias("tokens")))
    sums = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    groups = own.groupBy("group").agg(*sums)
    total = own.agg(*sums).first()
    share = F.greatest(*(F.col(c) * shards / max(total[c] or 0, 1) for c in SIZES))
    large = groups.where(share * grain > 1).select(
        "group", F.least(F.ceil(share * grain), "rows").cast("long").alias("parts"))
    items = cut_lineage(own.join(large, "group", "left").withColumn("item", F.when(
        F.col("parts").isNull(), F.pmod("group", F.lit(shards * grain))
    ).otherwise(F.xxhash64("group", F.pmod(F.xxhash64(doc), "parts")))))
    sizes = items.groupBy("item").agg(*sums).orderBy("item").toPandas()
    found = place(sizes[SIZES].to_numpy(dtype=float), shards) if len(sizes) else np.array([], int)
    table = own.sparkSession.createDataFrame(
        list(zip(sizes["item"].tolist(), found.tolist())), "item long, shard int")
    placed = items.join(F.broadcast(table), "item")
    numbered = running_total(placed, "shard", F.xxhash64(doc, "text_crc32"), F.lit(1), "slot")
    return numbered.select(doc, "size", "text_crc32", "shard", F.col("slot").cast("long"))

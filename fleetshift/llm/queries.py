"""The corpus operators applied to the tables of a source folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import work_root
from . import (fill_middle, html_text, katz, lexical_search, line_dedup, mixing, neighbours, packing, quality,
               sharding, simhash, substring_dedup, toxicity)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens, with its ids' CRC-32."""
    pieces = packing.token_pieces(read(spark, folder, "documents"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length",
                                      F.crc32("token_ids").alias("ids_crc32")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix of sources takes from each document."""
    plan = mixing.plan_mix(read(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.size("shards")).alias("taken"), "shards")


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return line_dedup.remove_spread_lines(read(spark, folder, "documents"))


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document, and whether it is kept by itself and by its host."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    return quality.assess(docs).select("doc_id", *quality.MEASURES, "base_failed", "kept",
                                       "source", "host_rate")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document it is linked to."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many stand in a passage seen before, and a digest of the rest."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "removed")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of each document, with shards of near-equal size."""
    return sharding.balance(read(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors for every hundredth one."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.main_text(read(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learnt from four fifths of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text").withColumn(
        "held_out", katz.held_out(F.col("doc_id")))
    model = katz.train(docs.where(~F.col("held_out")), f"{work_root(spark)}/language_model/{uuid4().hex}")
    return katz.score(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return lexical_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut and rearranged for infilling, with digests of the result and of the restored text."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return fill_middle.fill_in_middle(docs, texts=False).drop("text", "output")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of them and their labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text").withColumn(
        "held_out", toxicity.held_out(F.col("doc_id")))
    labels = read(spark, folder, "labels").where(~toxicity.held_out(F.col("doc_id")))
    found = toxicity.score(docs, toxicity.train(docs.where(~F.col("held_out")), labels), name="score")
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

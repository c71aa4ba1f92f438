"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it wrote and returns the
documents it keeps, with the same columns; the last one returns the packed
token pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetshift.llm import line_dedup, mixing, packing, quality, simhash
from fleetshift.workspace import work_root


NEEDED = ("doc_id", "text", "source")


def apply(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What an operator keeps of the documents, with all their columns.

    Columns that the stages don't need travel as one, so that their names can't clash
    with those an operator adds; a column ``source_columns`` of the documents is no exception.
    """
    others = [c for c in docs.columns if c not in NEEDED]
    rest = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(None)
    packed = docs.select(*NEEDED, rest.alias("source_columns"))
    return operator(packed).select(*[F.col(c) if c in NEEDED else F.col("source_columns")[c].alias(c) for c in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the rules or come from a host where most fail."""
    return apply(docs, lambda d: quality.assess(d).where("kept"))


def shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many sites share; every document stays."""
    return apply(docs, line_dedup.remove_spread_lines)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return apply(docs, simhash.keep_one_of_each)


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources meet their target weights."""
    return apply(docs, mixing.mix)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4,096 tokens."""
    return packing.pack(packing.token_pieces(docs, remembered=100_000))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", shared_lines),
    ("near duplicates", near_duplicates),
    ("source mix", source_weights),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder, each written before the next."""
    import uuid

    folder = f"{work_root(spark)}/pipeline/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

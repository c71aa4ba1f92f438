"""Plan jobs: type translation, plan edits and the staged plan of every server."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.validate import MAX_BLOB_SIZE
from ..plans import stage as P
from ..sources.catalog import read_catalog
from ..sources.rows import read_staff, typed_columns
from ..workspace import job_dir


def translate_types(spark: SparkSession, source: str) -> DataFrame:
    return P.translate_types(read_catalog(spark, source))


def plan_spark_types(spark: SparkSession, source: str) -> DataFrame:
    return P.plan_spark_types(read_catalog(spark, source))


def translate_expressions(spark: SparkSession, source: str) -> DataFrame:
    return P.translate_expressions(read_catalog(spark, source))


def identity_plan(spark: SparkSession, source: str) -> DataFrame:
    return P.identity_plan(read_catalog(spark, source))


def exclude_columns(spark: SparkSession, source: str) -> DataFrame:
    return P.exclude_binary_columns(read_catalog(spark, source))


def quote_defaults(spark: SparkSession, source: str) -> DataFrame:
    return P.quote_defaults(read_catalog(spark, source))


def set_migrate(spark: SparkSession, source: str) -> DataFrame:
    return P.set_migrate(read_catalog(spark, source))


def add_partitions(spark: SparkSession, source: str) -> DataFrame:
    return P.add_partitions(read_catalog(spark, source))


def stage_plan(spark: SparkSession, source: str, plan_dir: str | None = None) -> DataFrame:
    """Write the plan of all user schemas and return its columns."""
    target = plan_dir or job_dir(spark, source, "plan")
    return P.stage_plan(read_catalog(spark, source), target)


def read_table(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Typed column list of each server's hr.staff; the staff rows are read with it and stored under ``rows``.

    Servers with equal lists are read together.  The size limit of large objects is recorded
    with their columns.
    """
    cat = read_catalog(spark, source)
    columns = P.read_table_columns(cat)
    fields = ["position", "column_name", "spark_type", "nullable"]
    layouts = (columns.groupBy("server").agg(F.array_sort(F.collect_set(F.struct(*fields))).alias("columns"))
               .groupBy("columns").agg(F.collect_set("server").alias("servers")).collect())
    root = target or job_dir(spark, source, "staff_typed")
    for number, layout in enumerate(layouts):
        planned = [{"source": c["column_name"], "name": c["column_name"], "spark_type": c["spark_type"], "nullable": c["nullable"],
                    "options": {"max_blob_size": MAX_BLOB_SIZE} if c["spark_type"] == "binary" else None} for c in layout["columns"]]
        rows = read_staff(spark, source).where(F.col("server").isin(layout["servers"]))
        (typed_columns(rows, planned, keep=("server",)).hint("rebalance", "server").write.mode("overwrite")
         .partitionBy("server").parquet(f"{root}/rows/layout={number}"))
    return columns

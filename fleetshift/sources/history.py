"""Versions of the fleet's structure, and what changed between two of them.

Each version holds the base tables of every server with their columns and their primary
and unique keys.  Versions are numbered from 1 and never replaced, so a plan staged months
ago can be compared with its sources as they are today.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as C
from ..workspace import read_existing
from .catalog import Catalog

TABLE = ["server", "schema", "table_name"]
OBJECT = [*TABLE, "object_type", "object_name"]
SCHEMA = "server string, schema string, table_name string, object_type string, object_name string, definition string"


def structure(cat: Catalog) -> DataFrame:
    """One row per table, column and key, with a text that differs if its definition does."""
    base = C.tables(cat).distinct()
    tables = base.select(*TABLE, F.lit("table").alias("object_type"), F.col("table_name").alias("object_name"),
                         F.lit("").alias("definition"))
    columns = cat.columns.withColumnRenamed("table_schema", "schema").select(
        *TABLE, F.lit("column").alias("object_type"), F.col("column_name").alias("object_name"),
        F.to_json(F.array("column_type", "is_nullable", "column_default")).alias("definition"))
    parts = cat.key_columns.where(F.col("referenced_column_name").isNull()).select(
        "server", "constraint_schema", "table_name", "constraint_name", "ordinal_position", "column_name")
    keys = (cat.constraints.where(F.col("constraint_type").isin("PRIMARY KEY", "UNIQUE"))
            .join(parts, ["server", "constraint_schema", "table_name", "constraint_name"])
            .groupBy("server", F.col("constraint_schema").alias("schema"), "table_name", "constraint_name", "constraint_type")
            .agg(F.array_sort(F.collect_set(F.struct("ordinal_position", "column_name"))).alias("_parts"))
            .select(*TABLE, F.lit("key").alias("object_type"), F.col("constraint_name").alias("object_name"),
                    F.to_json(F.struct("constraint_type", F.transform("_parts", lambda p: p["column_name"]).alias("columns")))
                    .alias("definition")))
    return tables.unionByName(columns.unionByName(keys).join(base, TABLE, "left_semi")).distinct()


def store_version(cat: Catalog, root: str) -> int:
    """Store the structure of a catalog as the next version and return its number."""
    known = read_existing(cat.spark, root, "version int")
    version = 1 if known is None else (known.agg(F.max("version")).first()[0] or 0) + 1
    structure(cat).write.parquet(f"{root.rstrip('/')}/version={version}")
    return version


def compare_versions(spark: SparkSession, root: str, old: int, new: int) -> DataFrame:
    """What is only in the new version (added), only in the old one (dropped), or defined anew (changed).

    Columns and keys of added or dropped tables aren't listed; a table with a listed column or
    key is changed.  Names compare exactly.
    """
    before, after = (spark.read.schema(SCHEMA).parquet(f"{root.rstrip('/')}/version={v}") for v in (old, new))
    both = (before.withColumnRenamed("definition", "_old").join(after.withColumnRenamed("definition", "_new"), OBJECT, "full")
            .withColumn("change", F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "dropped")
                        .when(F.col("_old") != F.col("_new"), "changed")))
    is_table = F.col("object_type") == "table"
    kept = both.where(is_table & F.col("change").isNull()).select(*TABLE)
    parts = both.where(~is_table & F.col("change").isNotNull()).join(kept, TABLE, "left_semi")
    changed = parts.select(*TABLE).distinct().select(
        *TABLE, F.lit("table").alias("object_type"), F.col("table_name").alias("object_name"), F.lit("changed").alias("change"))
    found = [both.where(is_table & F.col("change").isNotNull()), parts, changed]
    return reduce(DataFrame.unionByName, [f.select(*OBJECT, "change") for f in found])

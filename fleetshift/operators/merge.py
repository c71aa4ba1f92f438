"""Merging late changes into a partitioned table, rewriting only the partitions they touch.

A table is a folder of data and a list of its partitions.  Data files are never changed:
a merge writes the touched partitions anew, as a run beside the old ones, and then a new list
that names the run of each partition.  Small partitions share files, sorted by partition, so
that the number of files follows the data and not the number of servers and years.  The list
is one file, so readers see the old table or the merged one.  A merge that stops midway leaves
the old list in force; running it again finishes it.  One writer at a time is assumed.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import checked_broadcast, cut_lineage, read_existing
from .audit import latest_rows

PARTITION = ["server", "_year"]
PLACE = ["_run", *PARTITION]
LIST_SCHEMA = "_run string, server string, _year int, rows bigint, version int"
NO_YEAR = 0                     # partition of rows without a year; no real date has year 0


def partition_list(spark: SparkSession, root: str) -> DataFrame:
    """The newest list of partitions with their rows; empty if nothing was written."""
    found = read_existing(spark, f"{root}/partitions", LIST_SCHEMA)
    if found is None:
        return spark.createDataFrame([], LIST_SCHEMA)
    newest = found.agg(F.max("version")).first()[0]
    return found.where(F.col("version") == F.lit(newest))


def read_versioned(spark: SparkSession, root: str, schema: str, places: DataFrame | None = None) -> DataFrame:
    """The table's rows as the newest list has them, or those of some of its partitions.

    Only runs that the list names are read; rows of partitions that a later run wrote anew are left out.
    """
    places = partition_list(spark, root) if places is None else places
    runs = [r[0] for r in places.select("_run").distinct().collect()]
    schema = f"{schema}, _year int, _run string"
    if not runs:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", f"{root}/data").parquet(*[f"{root}/data/_run={r}" for r in runs])
    return rows.join(checked_broadcast(places.select(*PLACE)), PLACE, "left_semi")


def write_version(rows: DataFrame, root: str, kept: DataFrame | None = None) -> None:
    """Write rows (with ``_year``) as a new run, then a list of its partitions and the ``kept`` ones."""
    spark, run = rows.sparkSession, uuid4().hex
    rows.hint("rebalance", *PARTITION).sortWithinPartitions(*PARTITION).write.parquet(f"{root}/data/_run={run}")
    written = spark.read.schema("server string, _year int").parquet(f"{root}/data/_run={run}").groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("rows")).select(F.lit(run).alias("_run"), *PARTITION, "rows")
    known = read_existing(spark, f"{root}/partitions", LIST_SCHEMA)
    version = 0 if known is None else (known.agg(F.max("version")).first()[0] or 0) + 1
    if kept is not None:
        written = written.unionByName(kept.select(*PLACE, "rows"))
    written.coalesce(1).write.mode("overwrite").parquet(f"{root}/partitions/version={version}")


def merge_changes(changes: DataFrame, root: str, year: Column, key: tuple[str, str] = ("server", "id")) -> DataFrame:
    """Merge changed rows into the table at ``root``; the newest row of each key stays.

    Returns one row per partition: rows before, changes written there, old rows that a
    change replaced, rows after, and whether it was rewritten.  Merging the same changes again
    leaves the table the same.  Changes without a key are ignored.
    """
    spark = changes.sparkSession
    columns = changes.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in changes.schema.fields)
    before = cut_lineage(partition_list(spark, root))
    new = cut_lineage(latest_rows(changes, key).withColumn("_year", F.coalesce(year, F.lit(NO_YEAR))))
    keys = checked_broadcast(new.select(*key))
    replaced = cut_lineage(read_versioned(spark, root, schema, before).join(keys, list(key), "left_semi"))
    # a change that is older than the row it meets leaves that row in place
    winners = latest_rows(new.select(*columns).unionByName(replaced.select(*columns)), key)
    winners = cut_lineage(winners.withColumn("_year", F.coalesce(year, F.lit(NO_YEAR))))
    counts = (winners.select(*PARTITION, F.lit(1).alias("i"), F.lit(0).alias("o"))
              .unionByName(replaced.select(*PARTITION, F.lit(0).alias("i"), F.lit(1).alias("o")))
              .groupBy(*PARTITION).agg(F.sum("i").alias("rows_in"), F.sum("o").alias("rows_out")))
    touched = cut_lineage(counts)
    stay = read_versioned(spark, root, schema, before.join(touched, PARTITION, "left_semi")).join(keys, list(key), "left_anti")
    if touched.limit(1).count():
        write_version(stay.select(*columns, "_year").unionByName(winners.select(*columns, "_year")), root,
                      before.join(touched, PARTITION, "left_anti"))
    after = partition_list(spark, root).select(*PARTITION, F.col("rows").alias("rows_after"))
    out = (before.select(*PARTITION, F.col("rows").alias("rows_before")).join(touched, PARTITION, "full")
           .join(after, PARTITION, "full"))
    number = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("rows_before", "rows_in", "rows_out", "rows_after")}
    return out.withColumns(number).select(
        "server", F.nullif("_year", F.lit(NO_YEAR)).alias("year"), *number,
        ((F.col("rows_in") + F.col("rows_out")) > 0).alias("rewritten"))

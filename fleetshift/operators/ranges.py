"""Even ranges of numeric keys, so that parallel readers of a source finish together.

Ids have gaps and hot values, so equal steps of the id leave readers idle.  Here the
distinct ids of all tables are put in order once, by range partitions, and a running
total of their rows says which range each id belongs to.  No table is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import checked_broadcast, cut_lineage

BOUND = "decimal(20,0)"


def running_rows(counted: DataFrame, table: list[str], value: str, rows: str) -> DataFrame:
    """Add ``_before``: the rows of the table with smaller values.  ``counted`` has each value once.

    The values are range-partitioned and fixed by a checkpoint; each partition adds up its
    own rows after the total of the table's earlier partitions.
    """
    placed = cut_lineage(counted.repartitionByRange(*table, value).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(*table).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(*table, "_part").agg(F.sum(rows).alias("_sum"))
    offsets = sums.select(*table, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*table, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("_inside", F.coalesce(F.sum(rows).over(inside), F.lit(0)))
            .join(checked_broadcast(offsets, materialize=True), [*table, "_part"])
            .withColumn("_before", F.col("_offset") + F.col("_inside")).drop("_part", "_offset", "_inside"))


def even_ranges(ids: DataFrame, table: list[str], rows_per_range: int = 1000) -> DataFrame:
    """Ranges of about equally many rows for each table, from a column ``id`` (NULLs don't count).

    A table of n ids gets at most n / ``rows_per_range`` ranges, rounded up.  An id is never split, so
    a hot one makes its range longer and may leave fewer ranges.  The first range is open
    below and the last one above, so that ids to come have a range too.
    """
    counted = ids.where(F.col("id").isNotNull()).groupBy(*table, "id").agg(F.count(F.lit(1)).alias("_rows"))
    running = running_rows(counted, table, "id", "_rows")
    totals = running.groupBy(*table).agg(F.sum("_rows").alias("_total"))
    ranges = F.ceil(F.col("_total") / rows_per_range)
    cut = running.join(checked_broadcast(totals), table).withColumn(
        "_range", F.floor(F.col("_before").cast("decimal(38,0)") * ranges / F.col("_total")))
    found = cut.groupBy(*table, "_range").agg(F.min("id").cast(BOUND).alias("_least"), F.sum("_rows").alias("row_count"))
    order = Window.partitionBy(*table).orderBy("_range")
    number = F.row_number().over(order)
    return found.select(*table, number.alias("range_no"), F.when(number > 1, F.col("_least")).alias("lower_bound"),
                        F.lead("_least").over(order).alias("upper_bound"), F.col("row_count").cast("bigint"))

"""Helpers shared by the corpus operators: words, row choice, running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, newline, vertical tab,
# form feed and carriage return.  ``bytes.split()`` cuts at the same six.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(df: DataFrame, group: str, order: Column, value: Column, name: str,
                  buckets: int = 1024) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows before this one.

    Rows of a group are taken in the order of the 64-bit hash ``order``.  The
    hash range is cut into buckets that are summed apart and then offset by
    the buckets before them, so a group with a third of all rows is spread
    over many tasks.  ``df`` is read twice and must give the same rows both
    times (a checkpointed frame does); ``group`` must not be NULL.
    """
    bits = (buckets - 1).bit_length()
    df = df.withColumns({"_order": order, "_value": value})
    df = df.withColumn("_bucket", F.shiftrightunsigned("_order", 64 - bits).cast("int"))
    sums = df.groupBy(group, "_bucket").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    sums = sums.select(group, "_bucket",
                       F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, "_bucket").orderBy("_order").rowsBetween(
        Window.unboundedPreceding, -1)
    df = df.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    return (df.join(sums, [group, "_bucket"])
            .withColumn(name, F.col("_before") + F.col("_inside"))
            .drop("_order", "_value", "_bucket", "_before", "_inside"))

"""Merging one table of many servers into a single table with fleet-wide ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..workspace import cut_lineage
from .audit import latest_rows


def numbered_in_order(rows: DataFrame, order: list, name: str) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... without gaps over all rows, in the given order.

    The rows are sorted by range, so no task holds more than its share.  Each
    keeps its partition and place, and only one row count per partition is
    needed to turn these into numbers.
    """
    placed = cut_lineage(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part).agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1)
            .drop("_at", "_part", "_start"))


def consolidate_people(rows: DataFrame, folder: str) -> DataFrame:
    """Write the current people of all servers as one table and return it.

    People are the latest row of each server and id, and every distinct row
    without an id.  They are numbered by server, id, last change and, where
    these agree, by all other columns, so the order and repeats of the input
    don't matter.  Managers are looked up on the person's own server.

    ``folder`` must be new.  It receives ``staff`` (all columns, with
    ``new_id`` and ``new_manager_id`` beside the old ones), ``ids`` (server,
    old and new id) and ``missing_managers`` (references that point to nobody).
    """
    people = latest_rows(rows).unionByName(rows.where(F.col("id").isNull()).distinct())
    first = ["server", "id", "last_update", "extracted_at"]
    order = [F.asc("server"), F.asc_nulls_last("id"), F.asc("last_update"), F.asc("extracted_at"),
             *[F.asc(c) for c in rows.columns if c not in first]]
    people = numbered_in_order(people, order, "new_id")
    managers = people.where(F.col("id").isNotNull()).select(
        "server", F.col("id").alias("manager_id"), F.col("new_id").alias("new_manager_id"))
    (people.join(managers, ["server", "manager_id"], "left")
     .select("new_id", "new_manager_id", "server", F.col("id").alias("old_id"),
             *[c for c in rows.columns if c not in ("server", "id")])
     .write.parquet(f"{folder}/staff"))
    staff = rows.sparkSession.read.parquet(f"{folder}/staff")
    staff.select("server", "old_id", "new_id").write.parquet(f"{folder}/ids")
    (staff.where(F.col("manager_id").isNotNull() & F.col("new_manager_id").isNull())
     .groupBy("server", "manager_id").agg(F.count(F.lit(1)).alias("people"))
     .write.parquet(f"{folder}/missing_managers"))
    return staff


# The same numbering as SQL over the source table (DuckDB dialect), for tests.
CONSOLIDATE_STAFF_SQL = """
WITH latest AS (
  SELECT * FROM staff_rows WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY server, id ORDER BY
    last_update DESC NULLS LAST, extracted_at DESC NULLS LAST, first_name DESC NULLS LAST,
    last_name DESC NULLS LAST, email DESC NULLS LAST, hired DESC NULLS LAST,
    separated DESC NULLS LAST, job_code DESC NULLS LAST, store_id DESC NULLS LAST,
    manager_id DESC NULLS LAST, grade DESC NULLS LAST, skills DESC NULLS LAST,
    salary DESC NULLS LAST, photo DESC NULLS LAST) = 1),
people AS (SELECT * FROM latest UNION ALL SELECT DISTINCT * FROM staff_rows WHERE id IS NULL),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY server NULLS FIRST, id NULLS LAST,
    last_update NULLS FIRST, extracted_at NULLS FIRST, first_name NULLS FIRST,
    last_name NULLS FIRST, email NULLS FIRST, hired NULLS FIRST, separated NULLS FIRST,
    job_code NULLS FIRST, store_id NULLS FIRST, manager_id NULLS FIRST, grade NULLS FIRST,
    skills NULLS FIRST, salary NULLS FIRST, photo NULLS FIRST) AS new_id
  FROM people)
SELECT p.new_id, p.server, p.id AS old_id, p.last_update, m.new_id AS new_manager_id
FROM numbered p LEFT JOIN numbered m ON m.server = p.server AND m.id = p.manager_id
"""

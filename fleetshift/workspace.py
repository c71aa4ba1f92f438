"""Shared folders for checkpoints and the tables that jobs write.

On a cluster the folder comes from ``spark.checkpoint.dir``, which must name
a folder every executor can reach.  Only a local session without that setting
gets a fresh temporary folder, so tests and single-machine runs work too.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

WORK_CONF = "spark.fleetshift.work.dir"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Root folder for checkpoints and job tables of this session.

    Tables there have a folder for each server.  Spark lists every folder in a task of its own, whose
    result is mostly overhead; unless the session says otherwise, a few tasks for each core list them all.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    root = spark.conf.get(WORK_CONF, None)
    if root:
        return root
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="fleetshift-")
    root = base.rstrip("/") + "/fleetshift"
    spark.conf.set(WORK_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return root


def job_dir(spark: SparkSession, source: str, job: str) -> str:
    """Stable folder for the tables ``job`` writes for the source at ``source``.

    It depends on the source's location alone, so a later run finds the
    tables, logs and completion records of an earlier one.
    """
    location = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/{tag}/{job}"


def read_existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def replace_servers(df: DataFrame, path: str, servers: DataFrame) -> None:
    """Write ``df`` partitioned by server, replacing all that ``servers`` had at ``path``.

    Dynamic overwrite touches only partitions that receive rows; those of
    refreshed servers without any are emptied afterwards.
    """
    spark = df.sparkSession
    old = read_existing(spark, path, "server string")
    known = [] if old is None else [r[0] for r in old.select("server").distinct().collect()]
    (df.hint("rebalance", "server").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("server").parquet(path))
    if not known:
        return
    names = spark.createDataFrame([(n,) for n in known], "server string")
    stale = (names.join(servers, "server", "left_semi")
             .join(df.select("server").distinct(), "server", "left_anti").collect())
    empty = spark.createDataFrame([], df.drop("server").schema)
    for row in stale:
        empty.write.mode("overwrite").parquet(f"{path}/server={quote(row[0], safe=' @+,;()')}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and cut its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def checked_broadcast(df: DataFrame, max_rows: int = 100_000, materialize: bool = False
                      ) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; otherwise join normally.

    Used for per-server rule tables (one row per server, or per server and
    bucket), and for aggregated key sets whose size depends on the data.
    Beyond ``max_rows`` the join is left to a shuffle, where adaptive
    execution still splits a skewed server.  With ``materialize`` the side is
    first checkpointed, so the count and the broadcast do not compute it
    twice.
    """
    from pyspark.sql import functions as F

    if materialize:
        df = cut_lineage(df)
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def rows_with_keys(rows: DataFrame, keys: DataFrame, on: list[str], max_rows: int = 100_000,
                   max_hashes: int = 5_000_000) -> DataFrame:
    """Rows whose columns ``on`` stand in ``keys``, without moving the rows that don't match.

    A small ``keys`` is broadcast.  Of a larger one only 64-bit hashes are, and the few
    rows that pass them are compared exactly.  Both sides need columns of the same types.
    """
    from pyspark.sql import functions as F

    keys = cut_lineage(keys.select(*on).distinct())
    n = keys.count()
    if n <= max_rows:
        return rows.join(F.broadcast(keys), on, "left_semi")
    if n <= max_hashes:
        hashes = keys.select(F.xxhash64(*on).alias("_hash"))
        rows = (rows.withColumn("_hash", F.xxhash64(*on)).join(F.broadcast(hashes), "_hash", "left_semi")
                .drop("_hash"))
    return rows.join(keys, on, "left_semi")


def run_concurrently(actions, max_workers: int = 8) -> list:
    """Run independent Spark actions (callables) from several threads at once.

    Many small jobs, such as writing each catalog table, otherwise leave most
    cores idle while each job's few tasks run; submitted together, their
    tasks share the cluster.  Results come back in order; the first error is
    raised after all actions finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(a) for a in actions]
    return [f.result() for f in futures]

"""Copy exported rows continuously as export files arrive.

The export folder is read as a file stream.  Each micro-batch goes through
the same numbering, casting, validation and routing as the batch copy
(``plans.migrate.classify``) inside ``foreachBatch``:

* Missing ids are numbered in arrival order.  The next free id of every
  server is kept in a small state table with one version per micro-batch;
  batch ``b`` starts from the version of the latest earlier batch, so ids
  stay gapless from the catalog start and never repeat.
* Every output of batch ``b`` (rows, quarantine, report, id state) is
  written under a ``batch=b`` partition with dynamic overwrite.  If a batch
  is re-run after a failure (the stream's checkpoint replays exactly the
  same files for an uncommitted batch), it replaces its own output, so no row
  is written twice and none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans import migrate as M
from ..plans import rules as R
from ..sources.catalog import Catalog
from ..workspace import cut_lineage, read_existing

STATE_SCHEMA = "batch bigint, server string, next_id bigint"


def _previous_state(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    st = read_existing(spark, path, STATE_SCHEMA)
    if st is None:  # first batch
        return None
    earlier = st.filter(F.col("batch") < batch_id)
    last = earlier.groupBy("server").agg(F.max("batch").alias("batch"))
    return earlier.join(last, ["server", "batch"]).select("server", "next_id")


def process_batch(batch: DataFrame, batch_id: int, cat: Catalog, spec: R.TableSpec,
                  target: str) -> None:
    """Classify and write one micro-batch idempotently under ``batch=<batch_id>``."""
    spark = batch.sparkSession
    t = M.CopyTarget(target)
    state_path = f"{target.rstrip('/')}/id_state"
    catalog_starts = R.identity_start(cat, spec.schema, spec.table)
    prev = _previous_state(spark, state_path, batch_id)
    if prev is None:
        starts = catalog_starts
    else:
        starts = (catalog_starts.join(prev, "server", "full")
                  .select("server", F.coalesce("next_id", "start").alias("start")))
    classified, _ = M.classify(batch, cat, spec, spec.schema, spec.table, starts=starts)
    classified = cut_lineage(classified.withColumn("batch", F.lit(batch_id).cast("bigint")))
    extra = [c for c in ("extracted_at",) if c in batch.columns
             and c.lower() not in {x.name.lower() for x in spec.columns}]
    M._write_servers(classified, t, spec, extra, prefix=("batch",))
    numbered = (classified.filter(~F.col("had_id")).groupBy("server")
                .agg(F.count(F.lit(1)).alias("n")))
    nxt = (starts.join(numbered, "server", "full")
           .select(F.lit(batch_id).cast("bigint").alias("batch"), "server",
                   (F.col("start") + F.coalesce("n", F.lit(0))).alias("next_id")))
    (nxt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(state_path))


def start_copy_stream(spark: SparkSession, export_path: str, schema, cat: Catalog,
                      spec: R.TableSpec, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Start the continuous copy of the files under ``export_path`` into ``target``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(export_path)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, b: process_batch(df, b, cat, spec, target)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_report(spark: SparkSession, target: str) -> DataFrame:
    """Per-server totals over every micro-batch written so far."""
    r = spark.read.parquet(M.CopyTarget(target).report)
    return r.groupBy("server").agg(*[F.sum(c).cast("bigint").alias(c)
                                     for c in M.REPORT_COLUMNS[1:]])

"""Repeated key values, reported once while export files arrive.

The stream counts each complete key value; the counts are its state and survive
restarts in the checkpoint.  A value is written to the report in the micro-batch that
brings its second row.  Each batch writes its own folder, so a batch that is run again after
a failure replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import validate as V
from ..operators.convert import cast_columns
from ..plans.rules import TableSpec
from ..workspace import checked_broadcast, read_existing

VALUE = ["server", "constraint_name", "key_values"]
REPORT_SCHEMA = "server string, constraint_name string, key_values array<string>, batch bigint"


def report_new(batch: DataFrame, batch_id: int, report: str) -> None:
    """Write the repeated values that no earlier batch has reported."""
    known = read_existing(batch.sparkSession, report, REPORT_SCHEMA)
    found = batch.select(*VALUE)
    if known is not None:
        found = found.join(known.where(F.col("batch") < batch_id).select(*VALUE), VALUE, "left_anti")
    found.write.mode("overwrite").parquet(f"{report}/batch={batch_id}")


def start_key_stream(spark: SparkSession, export_path: str, schema, keys: DataFrame, spec: TableSpec, report: str,
                     checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch the files under ``export_path`` for repeated values of ``keys`` until all present ones are read.

    ``keys`` has one row per server and key with its columns.  Values are cast as planned;
    one with a NULL part never counts.  Copies are combined before the state is updated, so
    a hot value costs one row per task.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    spec = V.only_columns(spec, keys, "columns")
    own = keys.groupBy("server").agg(F.collect_set(F.struct("constraint_name", "columns")).alias("_keys"))
    rows = cast_columns(reader.parquet(export_path), spec).join(checked_broadcast(own), "server")
    values = (rows.withColumn("_key", F.explode("_keys"))
              .select("server", F.col("_key.constraint_name").alias("constraint_name"),
                      V.key_text(spec, F.col("_key.columns")).alias("key_values"))
              .where(~F.exists("key_values", lambda v: v.isNull())))
    repeated = values.groupBy(*VALUE).count().where(F.col("count") > 1)
    return (repeated.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, b: report_new(df, b, report)).trigger(availableNow=True).start())

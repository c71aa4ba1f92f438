"""Reading exported user rows.

An export folder holds one Parquet table per user table; ``read_staff`` reads
``staff_rows`` (every server's ``hr.staff``) with its declared schema so the
scan prunes columns and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import checked_broadcast, read_existing
from .schemas import EXPORT_SCHEMA, STAFF_SCHEMA


def read_staff(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(STAFF_SCHEMA).parquet(f"{root.rstrip('/')}/staff_rows.parquet")


def as_fields(staff: DataFrame, columns: DataFrame) -> DataFrame:
    """Staff rows in the form of all other exports: texts in the column order of their own server.

    ``columns`` are the catalog's columns.  Numbers become plain decimals, binary values
    hexadecimal; a column that the export lacks is NULL.  A column ``numbered`` is kept.
    """
    own = columns.where((F.col("table_schema") == "hr") & (F.col("table_name") == "staff"))
    order = own.groupBy("server").agg(F.array_sort(F.collect_set(
        F.struct("ordinal_position", F.lower("column_name").alias("name")))).alias("_order"))
    text = [F.when(F.col(c).isNotNull(), F.hex(c)) if kind == "binary" else F.col(c).cast("string")
            for c, kind in staff.dtypes]
    texts = F.map_from_arrays(F.array(*[F.lit(c.lower()) for c in staff.columns]), F.array(*text))
    # The map goes through a one-element array, so that it is built once for a row, not for each column.
    fields = F.get(F.transform(F.array(texts), lambda row: F.transform(
        "_order", lambda c: F.try_element_at(row, c["name"]))), F.lit(0))
    return staff.join(checked_broadcast(order), "server").select(
        "server", F.lit("hr").alias("schema"), F.lit("staff").alias("table_name"), fields.alias("fields"),
        *(["numbered"] if "numbered" in staff.columns else []))


def read_exports(spark: SparkSession, root: str) -> DataFrame:
    """Exported rows of all tables but ``hr.staff``; none if the source folder has no such export."""
    found = read_existing(spark, f"{root.rstrip('/')}/export_rows.parquet", EXPORT_SCHEMA)
    if found is None:
        found = spark.createDataFrame([], EXPORT_SCHEMA)
    return found.withColumnRenamed("table_schema", "schema")


def typed_columns(df: DataFrame, columns, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select ``columns`` in order, cast, renamed, with per-column options as metadata.

    ``columns`` lists dicts with ``source`` (matched without regard to case),
    ``name`` (the target name), ``spark_type``, ``nullable`` and optional
    ``options`` (such as ``{"max_blob_size": "32767"}``), which travel with the
    schema in each field's metadata.  Values that do not fit become NULL.
    Columns named in ``keep`` come first, unchanged.
    """
    lookup = {c.lower(): c for c in df.columns}
    out = []
    for c in columns:
        src = lookup.get(c["source"].lower())
        value = F.col(src).try_cast(c["spark_type"]) if src else F.lit(None).cast(c["spark_type"])
        meta = {"source_name": c["source"], "nullable": bool(c.get("nullable", True)),
                **{k: str(v) for k, v in (c.get("options") or {}).items()}}
        out.append(value.alias(c["name"], metadata=meta))
    return df.select(*keep, *out)


def jdbc_read_options(url: str, table: str, partition_column: str, lower: int, upper: int,
                      partitions: int, fetch_size: int = 1000, **extra) -> dict:
    """Options for a partitioned ``spark.read.format("jdbc")`` scan of one source table.

    Spark splits [lower, upper] of ``partition_column`` into ``partitions``
    ranges and reads them in parallel; rows outside the bounds still go to
    the first and last range, so the bounds only balance the split.
    """
    return {"url": url, "dbtable": table, "partitionColumn": partition_column,
            "lowerBound": str(lower), "upperBound": str(upper), "numPartitions": str(partitions),
            "fetchsize": str(fetch_size), **{k: str(v) for k, v in extra.items()}}


def read_jdbc(spark: SparkSession, options: dict, columns=None) -> DataFrame:
    """Read one source table over JDBC with ``jdbc_read_options``; optionally typed.

    ``columns`` is the same list ``typed_columns`` takes, so a live server's
    rows get the planned order, names, types and column options.  (Not run
    in the tests: there is no source database here.)
    """
    df = spark.read.format("jdbc").options(**options).load()
    return typed_columns(df, columns) if columns else df

"""Row conversion: casting to planned types, defaults, and identity numbering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..functions.values import (decimal_precision, too_long, valid_date, valid_decimal,
                                valid_integer, valid_timestamp)
from ..plans.rules import ColumnSpec, TableSpec
from ..workspace import checked_broadcast, cut_lineage


def _source_column(df: DataFrame, name: str) -> str | None:
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def cast_value(src: Column, source_type: T.DataType, spec: ColumnSpec) -> Column:
    """Value of ``src`` in the planned Spark type; NULL when it does not fit."""
    t = spec.spark_type
    if t in ("smallint", "int", "bigint"):
        return valid_integer(src, source_type, t)
    dec = decimal_precision(t)
    if dec:
        return valid_decimal(src, source_type, *dec)
    if t == "date":
        if isinstance(source_type, T.StringType):
            return valid_date(src)
        return src.try_cast("date")
    if t == "timestamp_ntz":
        return valid_timestamp(src, source_type)
    if t == "string":
        return src if isinstance(source_type, T.StringType) else src.cast("string")
    if t == "binary":
        return F.unhex(src) if isinstance(source_type, T.StringType) else src  # text holds hexadecimal digits
    return src.try_cast(t)


def cast_column(src: Column, source_type: T.DataType, spec: ColumnSpec) -> tuple[Column, Column]:
    """``src`` in the planned type, and the column's name where its value failed or is too long."""
    value = cast_value(src, source_type, spec)
    failed = src.isNotNull() & value.isNull()
    if spec.max_length is not None:
        failed = failed | F.coalesce(too_long(value, spec.max_length), F.lit(False))
    return value.alias(spec.name), F.when(failed, F.lit(spec.name))


def cast_columns(df: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ("server",),
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Cast every column of ``spec`` and list the failed or too long ones.

    Returns ``keep`` columns, the cast columns in table order (named as in the
    catalog), ``extra`` columns unchanged, and ``cast_errors``: the names of
    the columns whose non-NULL value failed its type or exceeded its
    character limit.  A too-long value is kept; a failed one becomes NULL.
    One projection, so the whole cast stays in one code-generated stage.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out, errors = [], []
    for c in spec.columns:
        name = _source_column(df, c.name)
        if name is None:
            out.append(F.lit(None).cast(c.spark_type).alias(c.name))
            continue
        value, error = cast_column(F.col(name), types[name], c)
        out.append(value)
        errors.append(error)
    err = F.array_compact(F.array(*errors)) if errors else F.array().cast("array<string>")
    return df.select(*[F.col(k) for k in keep], *out, *[F.col(e) for e in extra],
                     err.cast("array<string>").alias("cast_errors"))


def cast_staff(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Staff rows cast to the planned types, with ``cast_errors``; repeats kept."""
    extra = tuple(c for c in ("extracted_at",) if c in df.columns
                  and c.lower() not in {x.name.lower() for x in spec.columns})
    return cast_columns(df, spec, keep=("server",), extra=extra)


def apply_defaults(df: DataFrame, defaults: DataFrame, spec: TableSpec,
                   now: dt.datetime) -> DataFrame:
    """Add the catalog default of every planned column the input lacks.

    ``defaults`` holds (server, column_name, column_default) of the table.
    Columns the input has keep their values, explicit NULLs included.
    ``CURRENT_TIMESTAMP`` becomes ``now``; other defaults are cast to the
    column's planned type.  The defaults are pivoted to one row per server
    and joined with a size-checked broadcast.
    """
    missing = [c for c in spec.columns if _source_column(df, c.name) is None]
    if not missing:
        return df
    per_server = defaults.groupBy("server").agg(*[
        F.max(F.when(F.lower("column_name") == c.name.lower(), F.col("column_default")))
        .alias(f"_d_{i}") for i, c in enumerate(missing)])
    joined = df.join(checked_broadcast(per_server), "server", "left")
    adds = []
    for i, c in enumerate(missing):
        text = F.col(f"_d_{i}")
        if c.spark_type == "timestamp_ntz":
            value = F.when(text == "CURRENT_TIMESTAMP", F.lit(now).cast("timestamp_ntz")) \
                .otherwise(cast_value(text, T.StringType(), c))
        else:
            value = cast_value(text, T.StringType(), c)
        adds.append(value.alias(c.name))
    return joined.select(*df.columns, *adds)


def number_missing_ids(df: DataFrame, starts: DataFrame, id_col: str = "id",
                       order: tuple[str, ...] = ("extracted_at", "last_update"),
                       buckets: int | None = None, group: str = "server") -> DataFrame:
    """Give rows without an id consecutive numbers per server, from the server's start.

    ``group`` names another column to number by, such as one for each table.

    Supplied ids are kept (``had_id`` true).  Missing ids get start, start+1,
    ... in ascending ``order``; ties are broken by a hash of the whole row
    and then the row itself, so the result does not depend on how the input
    is split, and exact repeats are numbered separately.

    Scale: a per-server ``row_number`` would put a whole server in one task.
    Instead the rows to number are range-partitioned on (server, order, tie),
    checkpointed so the bucket of each row is fixed, counted per bucket, and
    numbered inside each bucket after the running count of earlier buckets of
    the same server.  Only the small per-bucket count table is windowed per
    server.  Servers without a start leave their ids NULL.
    """
    spark = df.sparkSession
    cols = df.columns
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    supplied = df.filter(F.col(id_col).isNotNull()).withColumn("had_id", F.lit(True))
    tie = F.xxhash64(*[F.col(c) for c in cols])
    sort_cols = [F.col(group), *[F.col(c) for c in order], F.col("_tie")]
    missing = (df.filter(F.col(id_col).isNull()).withColumn("_tie", tie)
               .repartitionByRange(n, *sort_cols)
               .withColumn("_bucket", F.spark_partition_id()))
    missing = cut_lineage(missing)
    counts = missing.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_bucket").orderBy(
        *[F.col(c).asc_nulls_first() for c in order], "_tie",
        *[F.col(c).asc_nulls_first() for c in cols if c not in order])
    numbered = (missing.withColumn("_rn", F.row_number().over(within))
                .join(checked_broadcast(offsets, materialize=True), [group, "_bucket"])
                .join(checked_broadcast(starts.select(group, "start")), group, "left")
                .withColumn(id_col, (F.col("start") + F.col("_offset") + F.col("_rn") - 1)
                            .cast(df.schema[id_col].dataType))
                .withColumn("had_id", F.lit(False)))
    return supplied.unionByName(numbered.select(*cols, "had_id"))

"""Partition keys, partition routing, index-ordered layout and partitioned writes.

Routing is expressed as column expressions over a *scheme* struct: the
partition method, the key function and column, and the list of partitions
with their bounds, list values and subpartition names.  A scheme is either
a literal (one scheme for all rows) or joined per server from the catalog,
so one narrow pass over the rows routes every server by its own scheme.
"""

from __future__ import annotations

import math
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import date_key, day_number, epoch_seconds
from ..plans.rules import TableSpec
from ..workspace import checked_broadcast, cut_lineage


def partition_keys(cast: DataFrame, column: str = "hired") -> DataFrame:
    """Keys that partition expressions on a date column denote.

    epoch = seconds from 1970-01-01 to midnight, year, day of month (what
    to_days becomes for HASH), and the source's day number (for RANGE and
    LIST bounds).  All are NULL when the date is NULL.
    """
    d = F.col(column)
    return cast.select(
        "server", "id", d.alias(column),
        epoch_seconds(d).alias(f"{column}_epoch"), F.year(d).alias(f"{column}_year"),
        F.dayofmonth(d).alias(f"{column}_day"), day_number(d).alias(f"{column}_day_number"))


def scheme_literal(method: str, key: str, partitions: list[dict], sub_key: str | None = None
                   ) -> Column:
    """A scheme as a literal struct.

    ``key`` is a partition expression as MySQL stores it (``store_id``,
    ``year(`hired`)``); each partition is a dict with ``name`` and, by method,
    ``values`` (LIST), ``lo``/``hi`` (RANGE; None is open), ``is_default``
    and ``subs`` (subpartition names in remainder order).
    """
    from ..functions.text import key_column, key_function
    parts = []
    for p in partitions:
        vals = p.get("values")
        parts.append(F.struct(
            F.lit(p["name"]).alias("name"), F.lit(bool(p.get("is_default", False))).alias("is_default"),
            F.lit(p.get("lo")).cast("bigint").alias("lo"), F.lit(p.get("hi")).cast("bigint").alias("hi"),
            (F.array(*[F.lit(v).cast("bigint") for v in vals]) if vals is not None
             else F.lit(None)).cast("array<bigint>").alias("vals"),
            (F.array(*[F.lit(s) for s in p["subs"]]) if p.get("subs")
             else F.lit(None)).cast("array<string>").alias("subs")))
    k = F.lit(key.strip("`"))
    sk = F.lit(sub_key.strip("`") if sub_key else None).cast("string")
    return F.struct(F.lit(method).alias("method"), key_function(k).alias("fn"),
                    F.lower(key_column(k)).alias("col"), key_function(sk).alias("sub_fn"),
                    F.lower(key_column(sk)).alias("sub_col"),
                    F.array(*parts).alias("parts"))


def _value_of(spec: TableSpec, name: Column, fn: Column, for_hash: Column) -> Column:
    """Key of the row for column ``name`` under function ``fn`` (all as bigint)."""
    expr = None
    for c in spec.columns:
        col = F.col(c.name)
        if c.spark_type == "date":
            v = date_key(fn, col, for_hash)
        elif c.spark_type in ("smallint", "int", "bigint"):
            v = F.when(fn == "column", col.cast("bigint"))
        elif c.spark_type == "timestamp_ntz":
            v = date_key(fn, col.cast("date"), for_hash)
        else:
            continue
        cond = name == c.name.lower()
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return expr if expr is not None else F.lit(None).cast("bigint")


def key_value(df: DataFrame, expression: str, spec: TableSpec, for_hash: bool) -> Column | None:
    """Value of a partition expression on typed rows, or None if Spark can't evaluate it.

    Expressions on a date that the target translates follow that translation;
    all others are taken as Spark SQL.
    """
    from ..functions.text import KEY_FORM
    found = re.fullmatch(KEY_FORM, expression.strip())
    name = found and (found[2] or found[3] or found[4])
    column = next((c for c in spec.columns if name and c.name.lower() == name.lower()), None)
    fn = (found[1] or "column").lower() if found else None
    if column and fn in ("column", "unix_timestamp", "year", "to_days") and column.spark_type in ("date", "timestamp_ntz"):
        return date_key(F.lit(fn), F.col(f"`{column.name}`").cast("date"), F.lit(for_hash))
    try:
        value = (F.col(f"`{column.name}`") if column and fn == "column" else F.expr(expression)).try_cast("bigint")
        df.select(value.alias("_key")).schema
        return value
    except AnalysisException:
        return None


def route(df: DataFrame, scheme: Column, spec: TableSpec, key: Column | None = None,
          sub_key: Column | None = None) -> DataFrame:
    """Add ``partition_name``, ``subpartition_name`` and ``route_rejected``.

    LIST takes the partition whose values hold the key, RANGE the one with
    lo <= key < hi (open ends for MINVALUE/MAXVALUE, compared as numbers),
    and either falls back to a default partition or rejects.  HASH takes
    remainder abs(key mod n), truncating toward zero, with NULL as 0.
    HASH subpartitions of the chosen partition are picked the same way.
    A NULL scheme, or a method the target cannot take, leaves the row
    unpartitioned and accepted.  ``key`` and ``sub_key`` are the row's values of the
    partition expressions; by default they come from the scheme's column and function.
    """
    s = F.col("_scheme_r")
    method = s["method"]
    parts = s["parts"]
    k = F.col("_key_r")
    by_list = F.filter(parts, lambda p: F.coalesce(F.array_contains(p["vals"], k), F.lit(False)))
    by_range = F.filter(parts, lambda p: ~p["is_default"]
                        & (p["lo"].isNull() | (k >= p["lo"]))
                        & (p["hi"].isNull() | (k < p["hi"]))
                        & k.isNotNull())
    default = F.filter(parts, lambda p: p["is_default"])
    n = F.size(parts)
    hash_index = F.abs(F.coalesce(k, F.lit(0)) % F.greatest(n, F.lit(1)).cast("bigint")) + 1
    chosen = (F.when(method == "LIST", F.coalesce(F.try_element_at(by_list, F.lit(1)),
                                                  F.try_element_at(default, F.lit(1))))
              .when(method == "RANGE", F.coalesce(F.try_element_at(by_range, F.lit(1)),
                                                  F.try_element_at(default, F.lit(1))))
              .when(method == "HASH", F.try_element_at(parts, hash_index.cast("int"))))
    supported = method.isin("LIST", "RANGE", "HASH")
    sk = F.col("_subkey_r")
    subs = F.col("_chosen")["subs"]
    sub_index = F.abs(F.coalesce(sk, F.lit(0)) % F.greatest(F.size(subs), F.lit(1)).cast("bigint")) + 1
    sub_name = F.when(F.size(subs) > 0, F.try_element_at(subs, sub_index.cast("int")))
    return (df.withColumn("_scheme_r", scheme)
            .withColumn("_key_r", key if key is not None else _value_of(
                spec, F.col("_scheme_r")["col"], F.col("_scheme_r")["fn"], F.col("_scheme_r")["method"] == "HASH"))
            .withColumn("_subkey_r", sub_key if sub_key is not None else _value_of(
                spec, F.col("_scheme_r")["sub_col"], F.col("_scheme_r")["sub_fn"], F.lit(True)))
            .withColumn("_chosen", chosen)
            .withColumn("partition_name", F.col("_chosen")["name"])
            .withColumn("subpartition_name", F.when(F.col("_chosen").isNotNull(), sub_name))
            .withColumn("route_rejected",
                        F.coalesce(supported & F.col("_chosen").isNull(), F.lit(False)))
            .drop("_chosen", "_scheme_r", "_key_r", "_subkey_r"))


def count_routed(routed: DataFrame, by_server: bool = True) -> DataFrame:
    keys = ["server", "partition_name"] if by_server else ["partition_name", "subpartition_name"]
    return routed.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def cluster_by_index(df: DataFrame, index: list[tuple[Column, bool]], target: str,
                     partitions: int | None = None) -> None:
    """Write rows in index order: sorted within each file, with key ranges that at most touch.

    ``index`` lists (key expression, descending) pairs; NULLs sort first.
    The rows are range-partitioned on (server, index key) and sorted within
    each partition, then written partitioned by server; each task holds one
    contiguous key range.  A row hash comes last, so a key with very many rows
    spans several files.  Files of a server share no more than an end key, and their
    Parquet min/max statistics let readers skip data, as a BTREE would.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumns({f"_k{i}": e for i, (e, _) in enumerate(index)})
    order = [F.col("server")] + [
        F.col(f"_k{i}").desc_nulls_first() if desc else F.col(f"_k{i}").asc_nulls_first()
        for i, (_, desc) in enumerate(index)]
    spread = F.xxhash64(*[c for c, t in df.dtypes if not t.startswith("map")])
    (keyed.repartitionByRange(n, *order, spread).sortWithinPartitions(*order)
     .drop(*[f"_k{i}" for i in range(len(index))])
     .write.mode("overwrite").partitionBy("server").parquet(target))


def write_partitioned(df: DataFrame, target: str, columns: tuple[str, ...] = (
        "partition_name", "subpartition_name"), dynamic: bool = False) -> None:
    """Store rows in folders named by partition and subpartition.

    A ``rebalance`` on the partition columns lets adaptive execution split a
    hot partition over several writer tasks instead of one.  Rerunning
    replaces the earlier output (only the written partitions when
    ``dynamic``).
    """
    w = df.hint("rebalance", *columns).write.mode("overwrite")
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.partitionBy(*columns).parquet(target)


def cluster_by_two(df: DataFrame, first: Column, second: Column, target: str, files: int = 16) -> None:
    """Write rows so that a filter on either of two keys skips most files of a server.

    Each server's rows are cut into strips of about equal size by the first key, and each
    strip into tiles by the second; every tile is one file in the server's folder, as no
    task gets two tiles of a server.  With 16 files, a value of either
    key lies in about four.  Keys are numbers or dates; rows with equal keys are spread by
    a row hash, so a frequent value takes several files, and rows without a key go anywhere.
    """
    strips = math.ceil(math.sqrt(files))
    tiles = max(1, files // strips)
    chance = F.xxhash64(*df.columns) / F.lit(2.0 ** 64) + 0.5
    keyed = df.withColumns({"_u": chance, "_a": first.cast("double"), "_b": second.cast("double")})

    def cut(rows: DataFrame, within: list[str], key: str, parts: int, name: str) -> DataFrame:
        if parts == 1:
            return rows.withColumn(name, F.lit(0))
        cuts = rows.groupBy(*within).agg(F.percentile_approx(
            F.col(key) + F.col("_u"), [i / parts for i in range(1, parts)], 100_000).alias("_cuts"))
        place = F.size(F.filter("_cuts", lambda c: c < F.col(key) + F.col("_u")))
        return (rows.join(checked_broadcast(cuts, materialize=True), within)
                .withColumn(name, F.when(F.col(key).isNull(), F.floor(F.col("_u") * parts)).otherwise(place).cast("int")).drop("_cuts"))

    placed = cut(cut(keyed, ["server"], "_a", strips, "_strip"), ["server", "_strip"], "_b", tiles, "_tile")
    tasks = max(strips * tiles, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    task = F.pmod(F.hash("server"), F.lit(tasks)) + F.col("_strip") * tiles + F.col("_tile")
    (placed.withColumn("_task", task).repartitionById(tasks, "_task").select(*df.columns)
     .write.mode("overwrite").partitionBy("server").parquet(target))


def files_read(rows: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Per server: its files, and how many of them a filter for one value of each key reads on average.

    ``rows`` must be read from files; a file is read if its least and greatest key enclose the value.
    """
    named = rows.select("server", F.col("_metadata.file_path").alias("_file"), *[k.alias(n) for n, k in keys.items()])
    ends = named.groupBy("server", "_file").agg(*[F.struct(F.min(n).alias("lo"), F.max(n).alias("hi")).alias(n) for n in keys])
    ends = cut_lineage(ends.groupBy("server").agg(F.count(F.lit(1)).alias("files"),
                                                  *[F.collect_list(n).alias(f"_{n}") for n in keys]))
    # One row for each value of each key, the other keys being NULL, so that the files are read once for all keys.
    single = F.explode(F.array(*[F.struct(*[F.when(F.lit(m == n), F.col(m)).alias(m) for m in keys]) for n in keys]))
    values = named.select("server", single.alias("_value")).select("server", "_value.*").distinct()

    def average(n: str) -> Column:
        hit = F.size(F.filter(f"_{n}", lambda e: F.col(n).between(e["lo"], e["hi"])))
        return F.avg(F.when(F.col(n).isNotNull(), hit)).alias(f"files_by_{n}")

    found = values.join(checked_broadcast(ends), "server").groupBy("server").agg(*map(average, keys))
    return ends.select("server", "files").join(found, "server", "left")

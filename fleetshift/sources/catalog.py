"""Reading the raw catalog of a fleet, and storing validated snapshots.

A source folder holds one Parquet table per catalog table (``src_tables``,
``src_columns`` ...), each with a leading ``server`` column.  ``Catalog`` reads
them lazily with their declared schemas.  ``snapshot_catalog`` validates each
table, fills columns that older servers lack, and writes one snapshot
partitioned by server, so later jobs never go back to the sources.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import CATALOG_SCHEMAS, CATALOG_TABLES, OPTIONAL_COLUMNS


class CatalogSchemaError(ValueError):
    """A catalog file whose columns do not fit the declared schema."""


@dataclass
class Catalog:
    """Lazily read raw catalog tables of every server in one folder."""

    spark: SparkSession
    root: str
    suffix: str = ".parquet"
    _frames: dict[str, DataFrame] = field(default_factory=dict)
    _reading: RLock = field(default_factory=RLock, repr=False)

    def table(self, name: str) -> DataFrame:
        with self._reading:  # jobs in several threads list the files of a table once
            if name not in self._frames:
                self._frames[name] = (self.spark.read.schema(CATALOG_SCHEMAS[name])
                                      .parquet(f"{self.root}/{name}{self.suffix}"))
            return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        key = "src_" + name
        if key in CATALOG_SCHEMAS:
            return self.table(key)
        raise AttributeError(name)


def read_catalog(spark: SparkSession, root: str) -> Catalog:
    """Catalog tables stored as ``<root>/<table>.parquet``."""
    return Catalog(spark, root.rstrip("/"))


def read_snapshot(spark: SparkSession, snapshot_dir: str, missing: tuple[str, ...] = ()) -> Catalog:
    """Catalog tables of a snapshot written by ``snapshot_catalog``.

    Tables in ``missing``, which failed validation, are read as empty.
    """
    empty = {name: spark.createDataFrame([], CATALOG_SCHEMAS[name]) for name in missing}
    return Catalog(spark, snapshot_dir.rstrip("/") + "/snapshot", suffix="", _frames=empty)


def read_validated(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one catalog table and check its columns against the declared schema.

    Columns that servers before 8.0 lack are filled (``OPTIONAL_COLUMNS``);
    any other missing column, or a column of another type, raises
    ``CatalogSchemaError``.
    """
    declared = CATALOG_SCHEMAS[name]
    actual = spark.read.parquet(path)
    have = {f.name.lower(): f for f in actual.schema.fields}
    cols, problems = [], []
    for f in declared.fields:
        got = have.get(f.name.lower())
        if got is None:
            if f.name in OPTIONAL_COLUMNS.get(name, {}):
                cols.append(F.lit(OPTIONAL_COLUMNS[name][f.name]).cast(f.dataType).alias(f.name))
            else:
                problems.append(f"missing column {f.name}")
        elif got.dataType != f.dataType and not (
                isinstance(got.dataType, T.IntegralType) and isinstance(f.dataType, T.IntegralType)):
            problems.append(f"column {f.name} is {got.dataType.simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
        else:
            cols.append(F.col(got.name).cast(f.dataType).alias(f.name))
    if problems:
        raise CatalogSchemaError(f"{name}: " + "; ".join(problems))
    out = actual.select(*cols)
    for column, value in OPTIONAL_COLUMNS.get(name, {}).items():
        if value is not None:
            # rows of servers that lack the column carry NULL; give them its value
            out = out.withColumn(column, F.coalesce(F.col(column), F.lit(value)))
    return out


def snapshot_catalog(spark: SparkSession, source_dir: str, snapshot_dir: str) -> list[tuple[str, str]]:
    """Validate and store every catalog table, partitioned by server.

    A server present in the new data replaces its earlier snapshot in every
    table; other servers' snapshots stay.  A table that fails
    validation is skipped and reported; the others go on.  Returns the list of
    (table, error) failures.
    """
    from ..workspace import replace_servers, run_concurrently

    failures: list[tuple[str, str]] = []
    targets = {}
    frames = {}
    for name in CATALOG_TABLES:
        try:
            frames[name] = read_validated(spark, f"{source_dir.rstrip('/')}/{name}.parquet", name)
            targets[name] = f"{snapshot_dir.rstrip('/')}/snapshot/{name}"
        except Exception as exc:  # one bad table must not stop the others
            failures.append((name, str(exc)))

    if frames:
        servers = frames.get("src_schemata", next(iter(frames.values()))).select("server").distinct()

    def write(name):
        def go():
            replace_servers(frames[name], targets[name], servers)
        return go

    run_concurrently([write(n) for n in frames])
    return failures


def snapshot_counts(cat: Catalog) -> DataFrame:
    """Rows per (server, catalog_table) of all tables of a snapshot."""
    return reduce(DataFrame.unionByName, [
        cat.table(name).groupBy("server").agg(F.count(F.lit(1)).alias("rows"))
        .select("server", F.lit(name).alias("catalog_table"), "rows") for name in CATALOG_TABLES])

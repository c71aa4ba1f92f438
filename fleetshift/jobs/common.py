"""Shared inputs of the jobs: the staff table's plan, rules and cast rows."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators.convert import cast_staff, number_missing_ids
from ..plans import rules as R
from ..sources.catalog import Catalog, read_catalog
from ..sources.rows import read_staff

# The copied user table: MySQL schema and table name.
STAFF = ("hr", "staff")

# Time of the catalog snapshot (no time zone); defaults of CURRENT_TIMESTAMP
# take this value, and rows changed after it need a re-sync.
SNAPSHOT_TIME = dt.datetime(2026, 12, 1, 2, 0, 0)


@dataclass
class StaffInputs:
    """The staff export of one source folder with its catalog-derived plan."""

    spark: SparkSession
    source: str

    @cached_property
    def catalog(self) -> Catalog:
        return read_catalog(self.spark, self.source)

    @cached_property
    def raw(self) -> DataFrame:
        return read_staff(self.spark, self.source)

    @cached_property
    def spec(self) -> R.TableSpec:
        return R.table_spec(self.catalog, *STAFF)

    @cached_property
    def cast(self) -> DataFrame:
        """Every exported row cast to the planned types, with ``cast_errors``."""
        return cast_staff(self.raw, self.spec)

    @cached_property
    def starts(self) -> DataFrame:
        return R.identity_start(self.catalog, *STAFF)

    @cached_property
    def numbered(self) -> DataFrame:
        """Raw rows with missing ids numbered from each server's start."""
        return number_missing_ids(self.raw, self.starts)


def staff(spark: SparkSession, source: str) -> StaffInputs:
    return StaffInputs(spark, source)

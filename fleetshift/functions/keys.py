"""Partition keys that MySQL partition expressions on a date denote."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day number of 1970-01-01 in MySQL's TO_DAYS (days since year 0).
TO_DAYS_EPOCH = 719528
SECONDS_PER_DAY = 86400


def epoch_seconds(d: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to midnight of ``d``, no time zone."""
    return F.unix_date(d).cast("bigint") * F.lit(SECONDS_PER_DAY).cast("bigint")


def day_number(d: Column) -> Column:
    """MySQL's TO_DAYS: days since year 0."""
    return F.unix_date(d) + F.lit(TO_DAYS_EPOCH)


def date_key(fn: Column, d: Column, for_hash: Column) -> Column:
    """Key of function ``fn`` (unix_timestamp, year, to_days, column) over date ``d``.

    ``to_days`` is the day of the month for HASH placement (as the target
    translates it) and the day number for RANGE and LIST bounds.
    """
    return (F.when(fn == "unix_timestamp", epoch_seconds(d))
            .when(fn == "year", F.year(d).cast("bigint"))
            .when((fn == "to_days") & for_hash, F.dayofmonth(d).cast("bigint"))
            .when(fn == "to_days", day_number(d).cast("bigint"))
            .when(fn == "column", F.unix_date(d).cast("bigint")))

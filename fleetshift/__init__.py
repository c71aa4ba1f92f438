"""fleetshift: assess and migrate a fleet of MySQL-style servers with Spark.

The library reads one catalog snapshot of every server (shaped like MySQL's
``information_schema``), normalizes it into vendor-neutral catalog tables,
estimates the migration effort, derives an editable migration plan, and then
moves user rows: numbering missing identities, casting to the planned types,
reporting constraint violations, routing rows into LIST, RANGE and HASH
partitions, and writing partitioned tables with a log of what failed.

Every operator is a plain function from DataFrames to DataFrames.  Every
catalog frame carries a leading ``server`` column that is part of every join,
grouping and window key, so one job covers the whole fleet.
"""

__version__ = "0.1.0"

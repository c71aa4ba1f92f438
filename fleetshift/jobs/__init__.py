"""Runnable jobs: each takes a Spark session and the folder of the source tables.

A source folder holds the fleet's catalog snapshot (``src_*.parquet``) and
the exported user rows (``staff_rows.parquet``).  Jobs that write tables put
them under the session's shared work folder (see ``fleetshift.workspace``).
"""

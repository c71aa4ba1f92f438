"""A timetable for copying each server's tables with several workers.

Whenever a worker is free, it takes the table with the longest chain of tables
waiting behind it, among those whose referenced tables are all copied.  A server is done
no later than its total time divided by the workers, plus its longest chain.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.catalog import Catalog
from .audit import fk_load_order, reference_edges, table_bytes
from .catalog import BYTES_PER_HOUR, ceil_div

RESULT = ("server string, schema string, table_name string, seconds bigint, chain_seconds bigint, worker int, "
          "start_second bigint, end_second bigint")


def timetable(seconds: dict, parents: dict, workers: int) -> dict[object, tuple[int, int, int]]:
    """(chain, worker, start) of each task; ``parents`` names the tasks that must end before it.

    There must be no cycle among the parents.
    """
    children = {t: [] for t in seconds}
    waiting = {t: len(parents[t]) for t in seconds}
    for task, needed in parents.items():
        for parent in needed:
            children[parent].append(task)
    order = [t for t in sorted(seconds) if not waiting[t]]
    for task in order:                      # grows while it is read: parents before children
        for child in children[task]:
            waiting[child] -= 1
            if not waiting[child]:
                order.append(child)
    chain, behind = {}, {}
    for task in order:
        chain[task] = seconds[task] + max((chain[p] for p in parents[task]), default=0)
    for task in reversed(order):
        behind[task] = seconds[task] + max((behind[c] for c in children[task]), default=0)
    waiting = {t: len(parents[t]) for t in seconds}
    ready = [(-behind[t], t) for t in order if not waiting[t]]
    heapq.heapify(ready)
    free, running, now, out = list(range(1, workers + 1)), [], 0, {}
    while ready or running:
        while ready and free:
            _, task = heapq.heappop(ready)
            worker = heapq.heappop(free)
            out[task] = chain[task], worker, now
            heapq.heappush(running, (now + seconds[task], worker, task))
        now, worker, task = heapq.heappop(running)
        heapq.heappush(free, worker)
        for child in children[task]:
            waiting[child] -= 1
            if not waiting[child]:
                heapq.heappush(ready, (-behind[child], child))
    return out


def schedule_copies(cat: Catalog, workers: int = 4, bytes_per_hour: int = BYTES_PER_HOUR) -> DataFrame:
    """When each table is copied and by which worker of its server, from 1.

    References to tables in or behind a cycle don't count.  The tables of one server are
    scheduled in one task, from one small row each.
    """
    table = ["server", "schema", "table_name"]
    levels = fk_load_order(cat)
    _, edges = reference_edges(cat)
    placed = levels.where(F.col("level").isNotNull()).select(
        "server", F.col("schema").alias("r_schema"), F.col("table_name").alias("r_table"))
    parents = edges.join(placed, ["server", "r_schema", "r_table"]).groupBy(*table).agg(
        F.collect_set(F.to_json(F.array("r_schema", "r_table"))).alias("parents"))
    rows = (levels.join(table_bytes(cat), table).join(parents, table, "left")
            .select(*table, F.greatest(ceil_div(F.col("bytes").cast("decimal(38,0)") * 3600, bytes_per_hour), F.lit(1)).alias("seconds"),
                    F.to_json(F.array("schema", "table_name")).alias("name"), "parents"))

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        needed = {n: [] if p is None else list(p) for n, p in zip(group["name"], group["parents"])}
        found = timetable(dict(zip(group["name"], group["seconds"].tolist())), needed, workers)
        out = group[["server", "schema", "table_name", "seconds"]].copy()
        out["chain_seconds"], out["worker"], out["start_second"] = zip(*[found[n] for n in group["name"]])
        out["end_second"] = out["start_second"] + out["seconds"]
        return out

    return rows.groupBy("server").applyInPandas(plan, RESULT)

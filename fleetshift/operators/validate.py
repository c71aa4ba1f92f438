"""Row checks: NOT NULL, declared checks, enum and set members, keys and blob sizes.

Every check reports offending rows or counts and never removes data.  Rules
come per server from the catalog (``plans.rules``) and are joined to the rows
with a size-checked broadcast.  Checks that only need counts aggregate first
(partial aggregation combines map-side), so a hot server or a hot value never
becomes one large group in a single task.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.rules import TableSpec
from ..workspace import checked_broadcast, rows_with_keys

# Default max_blob_size of the source connector: large objects above this
# many bytes are reported.
MAX_BLOB_SIZE = 32767


def check_not_null(raw: DataFrame, not_null: DataFrame) -> DataFrame:
    """(server, column_name, violations) for NULLs in NOT NULL columns.

    ``not_null`` holds (server, column_name).  NULLs of every column are
    counted per server in one aggregation, then matched to each server's own
    NOT NULL columns.
    """
    cols = [c for c in raw.columns if c != "server"]
    per_server = raw.groupBy("server").agg(*[
        F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(c) for c in cols])
    long = per_server.select("server", F.explode(F.array(*[
        F.struct(F.lit(c).alias("col"), F.col(c).cast("bigint").alias("violations"))
        for c in cols])).alias("x")).select("server", F.col("x.col").alias("col"), "x.violations")
    rules = not_null.withColumn("col", F.lower("column_name"))
    return (long.withColumn("col", F.lower("col")).join(rules, ["server", "col"])
            .filter(F.col("violations") > 0).select("server", "column_name", "violations"))


def analyzable_clauses(df: DataFrame, clauses: list[str]) -> tuple[dict[str, Column], dict[str, str]]:
    """Split check clauses into those Spark can evaluate on ``df`` and the rest with errors."""
    ok, bad = {}, {}
    for cl in clauses:
        try:
            e = F.expr(cl)
            df.select(e.alias("_chk")).schema
            ok[cl] = e
        except Exception as exc:  # a clause in a dialect Spark cannot read
            bad[cl] = str(exc)
    return ok, bad


def distinct_clauses(rules: DataFrame) -> list[str]:
    """The distinct clause texts of a table's checks (a handful per table)."""
    return sorted(r["clause"] for r in rules.select("clause").distinct().collect()
                  if r["clause"] is not None)


def check_predicates(cast: DataFrame, rules: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """(server, constraint_name, violations) of declared checks on cast rows.

    Only a FALSE result violates; NULL passes.  Each distinct clause is
    evaluated once per row and the violations are summed per server in one
    aggregation.  Returns the counts (0 included; NULL for a clause Spark
    cannot evaluate) and the unevaluated clauses with their errors.
    """
    clauses = distinct_clauses(rules)
    ok, bad = analyzable_clauses(cast, clauses)
    if ok:
        names = list(ok)
        agg = cast.groupBy("server").agg(*[
            F.sum(F.when(ok[cl].eqNullSafe(F.lit(False)), 1).otherwise(0)).alias(f"_c{i}")
            for i, cl in enumerate(names)])
        long = agg.select("server", F.explode(F.array(*[
            F.struct(F.lit(cl).alias("clause"), F.col(f"_c{i}").cast("bigint").alias("v"))
            for i, cl in enumerate(names)])).alias("x")).select("server", "x.clause", "x.v")
        out = rules.join(long, ["server", "clause"], "left")
        known = F.col("clause").isin(*names)
    else:
        out = rules.withColumn("v", F.lit(None).cast("bigint"))
        known = F.lit(False)
    return (out.select("server", "constraint_name",
                       F.when(known, F.coalesce("v", F.lit(0))).cast("bigint").alias("violations")),
            bad)


def violated_checks(clauses: dict[str, Column], checks: str = "_checks") -> Column:
    """Per-row array of names of the row's server's checks that are FALSE.

    The rows must carry ``checks``: their server's array of (constraint_name,
    clause) structs.  A clause is evaluated only on rows of servers that
    declare it, so one that fails on its data stops no other server.
    """
    if not clauses:
        return F.array().cast("array<string>")
    empty = F.array().cast("array<struct<constraint_name:string,clause:string>>")
    own = F.coalesce(F.col(checks), empty)
    declared = F.array_compact(F.transform(own, lambda c: c["clause"]))
    flags = F.create_map(*[
        x for cl, e in clauses.items() for x in (
            F.lit(cl), F.when(F.array_contains(declared, F.lit(cl)), e.eqNullSafe(F.lit(False))))])
    hit = F.filter(own,
                   lambda c: F.coalesce(F.try_element_at(flags, c["clause"]), F.lit(False)))
    return F.transform(hit, lambda c: c["constraint_name"])


def check_members(values: DataFrame, column: str, rules: DataFrame, is_set: bool) -> DataFrame:
    """(server, value, rows) of enum or set values outside the server's member list.

    Rows are first counted per (server, value), so the member test runs once
    per distinct value.  For a set, a value violates when any comma-separated
    element is not a member; NULL and '' pass, repeated members pass.  For an
    enum, a non-NULL value that is not exactly a member violates.
    """
    counted = (values.groupBy("server", F.col(column).alias("value"))
               .agg(F.count(F.lit(1)).alias("rows")).filter(F.col("value").isNotNull()))
    joined = counted.join(checked_broadcast(rules), "server")
    if is_set:
        bad = (F.col("value") != "") & F.exists(F.split("value", ",", -1),
                                                 lambda e: ~F.array_contains("members", e))
    else:
        bad = ~F.array_contains("members", F.col("value"))
    return joined.filter(bad).select("server", "value", "rows")


def member_violation(value: Column, members: Column, is_set: bool) -> Column:
    """Row-level form of ``check_members``: true when the value is outside the members."""
    if is_set:
        bad = (value != "") & F.exists(F.split(value, ",", -1),
                                       lambda e: ~F.array_contains(members, e))
    else:
        bad = ~F.array_contains(members, value)
    return F.coalesce(value.isNotNull() & members.isNotNull() & bad, F.lit(False))


def key_text(spec: TableSpec, names: Column) -> Column:
    """Array of the row's values (as text) of the lower-cased column ``names``."""
    def pick(n):
        expr = F.when(F.lit(False), F.lit(""))
        for c in spec.columns:
            v = F.col(c.name).cast("string")
            expr = expr.when(n == c.name.lower(), v)
        return expr
    return F.transform(names, pick)


def only_columns(spec: TableSpec, rules: DataFrame, *lists: str) -> TableSpec:
    """The spec with only the columns that key rules name, so that scans read no others."""
    names = rules.select(F.explode(F.concat(*lists))).distinct().collect()
    used = {r[0].lower() for r in names if r[0]}
    return replace(spec, columns=tuple(c for c in spec.columns if c.name.lower() in used))


KEY = ["server", "constraint_name", "key"]


def key_values(rows: DataFrame, rules: DataFrame, spec: TableSpec, columns: str = "columns", keep: tuple[str, ...] = ()
               ) -> DataFrame:
    """Each row once per rule of its server, with the rule and the row's ``key``: its values of the rule's ``columns``."""
    own = rules.groupBy("server").agg(F.collect_list(F.struct(*[c for c in rules.columns if c != "server"])).alias("_rules"))
    return (rows.join(checked_broadcast(own), "server").select("server", F.explode("_rules").alias("_rule"), *keep, *[
        f"`{c}`" for c in spec.names() if c not in keep])
        .select("server", "_rule", *keep, key_text(spec, F.col(f"_rule.{columns}")).alias("key")))


def broken_keys(cast: DataFrame, keys: DataFrame, spec: TableSpec) -> DataFrame:
    """Key values that violate a primary or unique key, with their number of rows ``n`` and whether they are ``complete``.

    A complete key value in two or more rows makes all of them violate.  A
    primary key with a NULL part violates; a unique key with one is exempt.
    Values are counted before the shuffle, so even a hot one (a NULL email on a
    large server) is combined first.
    """
    values = key_values(cast, keys.select("server", "constraint_name", "is_primary", "columns"),
                        only_columns(spec, keys, "columns"))
    values = (values.select("server", "_rule.constraint_name", "_rule.is_primary", "key")
              .withColumn("complete", F.forall("key", lambda x: x.isNotNull())).where(F.col("complete") | F.col("is_primary")))
    return (values.groupBy(*KEY, "complete").agg(F.count(F.lit(1)).alias("n"))
            .where(~F.col("complete") | (F.col("n") > 1)))


def check_unique(cast: DataFrame, keys: DataFrame, spec: TableSpec, broken: DataFrame | None = None) -> DataFrame:
    """(server, constraint_name, violating_rows, repeated_keys) per primary or unique key.

    ``broken`` are the table's ``broken_keys``, where they are known already.
    """
    broken = broken_keys(cast, keys, spec) if broken is None else broken
    viol = broken.groupBy("server", "constraint_name").agg(
        F.sum("n").alias("violating_rows"), F.count_if("complete").alias("repeated_keys"))
    return (keys.select("server", "constraint_name").distinct()
            .join(viol, ["server", "constraint_name"], "left")
            .select("server", "constraint_name",
                    F.coalesce("violating_rows", F.lit(0)).cast("bigint").alias("violating_rows"),
                    F.coalesce("repeated_keys", F.lit(0)).cast("bigint").alias("repeated_keys")))


def self_references(fks: DataFrame, spec: TableSpec) -> DataFrame:
    """Foreign keys that reference the table itself."""
    return fks.filter((F.col("remote_table") == spec.table) & (F.col("remote_schema") == spec.schema))


def missing_parents(cast: DataFrame, fks: DataFrame, spec: TableSpec, parents: DataFrame | None = None) -> DataFrame:
    """Values of foreign keys without a parent row, with their number of rows ``n``.

    Only keys that reference the same table are checked here (the rows are
    their own parents unless ``parents`` is given).  A row with a NULL part is
    exempt.  Child keys are counted per distinct value first, then
    anti-joined with the parent keys on (server, key, value); both
    sides shuffle on the key value, which spreads even a hot server.
    """
    own = self_references(fks, spec)
    rules = own.select("server", "constraint_name", "columns", "remote_columns")

    def values(rows: DataFrame, columns: str) -> DataFrame:
        found = key_values(rows, rules, only_columns(spec, own, columns), columns)
        return (found.select("server", "_rule.constraint_name", "key").where(F.forall("key", lambda x: x.isNotNull()))
                .groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")))

    return values(cast, "columns").join(
        values(cast if parents is None else parents, "remote_columns"), KEY, "left_anti")


def check_foreign_keys(cast: DataFrame, fks: DataFrame, spec: TableSpec, parents: DataFrame | None = None,
                       missing: DataFrame | None = None) -> DataFrame:
    """(server, constraint_name, orphan_rows, missing_parents) per foreign key within the table.

    ``missing`` are the table's ``missing_parents``, where they are known already.
    """
    missing = missing_parents(cast, fks, spec, parents) if missing is None else missing
    orphans = (missing.groupBy("server", "constraint_name")
               .agg(F.sum("n").alias("orphan_rows"), F.count(F.lit(1)).alias("missing_parents")))
    return (self_references(fks, spec).select("server", "constraint_name").distinct()
            .join(orphans, ["server", "constraint_name"], "left")
            .select("server", "constraint_name",
                    F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
                    F.coalesce("missing_parents", F.lit(0)).cast("bigint").alias("missing_parents")))


def violating_rows(cast: DataFrame, spec: TableSpec, keys: DataFrame | None = None, broken: DataFrame | None = None,
                   fks: DataFrame | None = None, missing: DataFrame | None = None) -> DataFrame:
    """The rows behind ``broken`` keys and ``missing`` parents, with the constraint's name, for a review table.

    All keys are looked up in one pass over the rows, and only matching rows move.
    """
    rules, found = [], []
    for kind, declared, values in (("key", keys, broken), ("reference", None if fks is None else self_references(fks, spec), missing)):
        if declared is not None:
            rules.append(declared.select("server", "constraint_name", "columns", F.lit(kind).alias("kind")))
            found.append(values.select(*KEY, F.lit(kind).alias("kind")))
    rules, found = reduce(DataFrame.unionByName, rules), reduce(DataFrame.unionByName, found)
    used = only_columns(spec, rules, "columns")
    row = F.struct(*[F.col(f"`{c}`") for c in cast.columns]).alias("_row")
    values = key_values(cast.select("server", row, *[f"`{c}`" for c in used.names()]), rules, used, keep=("_row",))
    values = values.select("server", "_rule.constraint_name", "_rule.kind", "key", "_row")
    return rows_with_keys(values, found, [*KEY, "kind"]).select("_row.*", "constraint_name")


def unique_violations(cast: DataFrame, keys: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows that violate a primary or unique key, with the key's name."""
    return violating_rows(cast, spec, keys, broken_keys(cast, keys, spec))


def orphan_rows(cast: DataFrame, fks: DataFrame, spec: TableSpec,
                parents: DataFrame | None = None) -> DataFrame:
    """The rows without a parent, with the foreign key's name."""
    return violating_rows(cast, spec, fks=fks, missing=missing_parents(cast, fks, spec, parents))


def check_blob_size(rows: DataFrame, column: str = "photo", limit: int = MAX_BLOB_SIZE) -> DataFrame:
    """(server, over_limit_rows, max_bytes): large objects above ``limit`` bytes, never cut."""
    size = F.octet_length(F.col(column))
    return rows.groupBy("server").agg(
        F.sum(F.when(size > limit, 1).otherwise(0)).cast("bigint").alias("over_limit_rows"),
        F.max(size).cast("bigint").alias("max_bytes"))

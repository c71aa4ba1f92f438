"""Plan operators against the same rules written as SQL, plus unit cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetshift.jobs import plan_jobs
from fleetshift.plans import stage

from .oracle import assert_same

CASES = {
    "translate_types": (plan_jobs.translate_types, stage.TRANSLATE_TYPES_SQL),
    "plan_spark_types": (plan_jobs.plan_spark_types, stage.PLAN_SPARK_TYPES_SQL),
    "translate_expressions": (plan_jobs.translate_expressions, stage.TRANSLATE_EXPRESSIONS_SQL),
    "identity_plan": (plan_jobs.identity_plan, stage.IDENTITY_PLAN_SQL),
    "exclude_columns": (plan_jobs.exclude_columns, stage.EXCLUDE_COLUMNS_SQL),
    "quote_defaults": (plan_jobs.quote_defaults, stage.QUOTE_DEFAULTS_SQL),
    "set_migrate": (plan_jobs.set_migrate, stage.SET_MIGRATE_SQL),
    "read_table": (plan_jobs.read_table, stage.READ_TABLE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_plan_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    df = job(spark, root)
    assert_same(df, sql, root, df.columns)


def test_quote_default_literals(spark):
    from fleetshift.functions.text import quote_default
    rows = [("4.50",), ("it's",), ("",), ("NULL",), ("-12",), ("CURRENT_TIMESTAMP",), (None,),
            ("a\\b",), ("007",), ("1e5",)]
    df = spark.createDataFrame(rows, "d string")
    got = [r[0] for r in df.select(quote_default(F.col("d"))).collect()]
    assert got == ["'4.50'", "'it''s'", "''", "'NULL'", "-12", "CURRENT_TIMESTAMP", None,
                   "E'a\\\\b'", "007", "'1e5'"]


def test_translate_expression_cases(spark):
    from fleetshift.functions.text import translate_expression
    rows = [("unix_timestamp(`hired`)",), ("YEAR(`d`)",), ("to_days(`purchased`)",),
            ("store_id",), ("year(`a`) + 1",), (None,), ("year(`a`b`)",)]
    df = spark.createDataFrame(rows, "k string")
    got = [r[0] for r in df.select(translate_expression(F.col("k"))).collect()]
    assert got == ["EXTRACT(epoch FROM hired)", "EXTRACT(year FROM d)",
                   "EXTRACT(day FROM purchased)", "store_id", "year(`a`) + 1", None, "year(`a`b`)"]


def test_members_keep_commas_quotes_and_parens(spark):
    from fleetshift.functions.text import members
    df = spark.createDataFrame([("enum('new','it''s done','a,b','x)y')",), ("set('')",)], "t string")
    got = [r[0] for r in df.select(members(F.col("t"))).collect()]
    assert got == [["new", "it's done", "a,b", "x)y"], [""]]


def test_add_partitions_only_unpartitioned_servers(spark, sf001):
    df = plan_jobs.add_partitions(spark, sf001)
    by_server = {}
    for r in df.collect():
        by_server.setdefault(r["server"], []).append(r)
    added = [s for s, rows in by_server.items()
             if any(r["partition_name"] == "staff_default" for r in rows)]
    assert added
    for s in added:
        rows = {r["partition_name"]: r for r in by_server[s]}
        assert set(rows) == {"staff_2000", "staff_2010", "staff_2020", "staff_default"}
        assert rows["staff_2010"]["values"] == ["'2000-01-01'", "'2010-01-01'"]
        assert rows["staff_default"]["is_default"] and rows["staff_default"]["values"] == []


def test_plan_edits_and_chosen_schemas(spark, sf001):
    from fleetshift.sources.catalog import read_catalog
    cat = read_catalog(spark, sf001)
    objects = stage.set_migrate(cat, migrate_views=True)
    edited = stage.set_migrate_flag(objects, "view", F.lit(True), False)
    assert edited.filter((F.col("kind") == "view") & F.col("migrate")).count() == 0
    assert edited.filter(F.col("kind") == "table").filter(~F.col("migrate")).count() == 0
    chosen = spark.createDataFrame([("core01.fleet.test", "hr")], "server string, schema string")
    plan = stage.stage_plan(cat, schemas=chosen)
    got = {(r["server"], r["schema"]) for r in plan.select("server", "schema").distinct().collect()}
    assert got == {("core01.fleet.test", "hr")}
    full = stage.stage_plan(cat).filter((F.col("server") == "core01.fleet.test")
                                        & (F.col("schema") == "hr"))
    assert full.count() == plan.count()


def test_precision_and_scale_come_from_one_place(spark):
    from fleetshift.functions.types import spark_type
    rows = [("decimal(12,2)", 5, None), ("decimal(12,2)", None, 1), ("decimal(7)", None, None), ("decimal", 9, None), ("decimal(5,1)", 6, 3)]
    df = spark.createDataFrame(rows, "t string, p bigint, s bigint")
    found = [r[0] for r in df.select(spark_type(F.lit("decimal"), F.col("t"), F.col("p"), F.col("s"))).collect()]
    assert found == ["decimal(12,2)", "decimal(12,2)", "decimal(7,0)", "decimal(10,0)", "decimal(6,3)"]


def test_staff_rows_are_read_as_planned(spark, sf001, tmp_path):
    plan = plan_jobs.read_table(spark, sf001, str(tmp_path)).where("server = 'core01.fleet.test'").orderBy("position").collect()
    rows = spark.read.parquet(f"{tmp_path}/rows").where("server = 'core01.fleet.test'")
    types = dict(rows.dtypes)
    assert {r["column_name"]: r["spark_type"] for r in plan}.items() <= types.items()
    assert rows.count() == spark.read.parquet(f"{sf001}/staff_rows.parquet").where("server = 'core01.fleet.test'").count()
    assert rows.schema["photo"].metadata["max_blob_size"] == "32767"


def test_failed_identities_are_counted(spark, sf001, tmp_path):
    from fleetshift.jobs import migrate_jobs
    failed = migrate_jobs.migrate_identity(spark, sf001, str(tmp_path)).where("status = 'failed'").count()
    assert migrate_jobs.count_failed_identities(spark, sf001, str(tmp_path)) == failed > 0

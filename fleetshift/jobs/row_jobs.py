"""Row jobs on the staff export: casts, defaults, checks, keys, routing and layout.

Each job reads the export and the catalog of one source folder.  The rules of
``hr.staff`` are taken per server from the catalog; rows are never filtered
or capped, repeats are kept and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import layout as L
from ..operators import validate as V
from ..operators.convert import apply_defaults as _apply_defaults
from ..plans import rules as R
from ..workspace import job_dir
from .common import SNAPSHOT_TIME, STAFF, staff

# The fleet's LIST scheme of hr.staff on store_id (there is no default partition).
STAFF_LIST_SCHEME = (
    ("p_harbor", (1, 4, 7, 22)),
    ("p_valley", (2, 5, 8, 11, 14)),
    ("p_ridge", (3, 6, 9, 12, 15, 18)),
    ("p_plain", (10, 13, 16, 17, 19, 20)),
)

# A RANGE scheme on store_id: partition name and exclusive upper bound (None: MAXVALUE).
STAFF_RANGE_SCHEME = (("p_lt_5", 5), ("p_lt_10", 10), ("p_lt_15", 15), ("p_lt_20", 20),
                      ("p_lt_maxvalue", None))

# HASH on store_id with four partitions p0..p3.
STAFF_HASH_PARTITIONS = 4

# RANGE on year(hired) with upper bounds, each split two ways by HASH on to_days(hired).
STAFF_YEAR_SCHEME = (("p1995", 1995), ("p2010", 2010), ("pmax", None))
STAFF_YEAR_SUBPARTITIONS = 2


def list_scheme():
    return L.scheme_literal("LIST", "`store_id`",
                            [{"name": n, "values": list(v)} for n, v in STAFF_LIST_SCHEME])


def range_scheme():
    parts, lo = [], None
    for name, hi in STAFF_RANGE_SCHEME:
        parts.append({"name": name, "lo": lo, "hi": hi})
        lo = hi
    return L.scheme_literal("RANGE", "`store_id`", parts)


def hash_scheme():
    return L.scheme_literal("HASH", "`store_id`",
                            [{"name": f"p{i}"} for i in range(STAFF_HASH_PARTITIONS)])


def year_scheme():
    return L.scheme_literal("RANGE", "year(`hired`)", _year_parts(), sub_key="to_days(`hired`)")


def cast_table(spark: SparkSession, source: str) -> DataFrame:
    """Every exported row cast to its planned types, with the failed or too long columns."""
    return staff(spark, source).cast


def apply_defaults(spark: SparkSession, source: str) -> DataFrame:
    """Fill grade, separated and last_update from catalog defaults, as if the export lacked them."""
    s = staff(spark, source)
    lacking = s.raw.drop("grade", "separated", "last_update")
    defaults = s.catalog.columns.filter((F.col("table_schema") == STAFF[0])
                                        & (F.col("table_name") == STAFF[1]))
    filled = _apply_defaults(lacking, defaults.select("server", "column_name", "column_default"),
                             s.spec, SNAPSHOT_TIME)
    return filled.select("server", "id", "extracted_at", "grade", "separated", "last_update")


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    s = staff(spark, source)
    return V.check_not_null(s.raw, R.not_null_columns(s.catalog, *STAFF))


def check_predicates(spark: SparkSession, source: str) -> DataFrame:
    s = staff(spark, source)
    out, _ = V.check_predicates(s.cast, R.check_rules(s.catalog, *STAFF))
    return out


def check_enum(spark: SparkSession, source: str) -> DataFrame:
    s = staff(spark, source)
    return V.check_members(s.raw, "grade", R.member_rules(s.catalog, *STAFF, "grade"), False)


def check_set(spark: SparkSession, source: str) -> DataFrame:
    s = staff(spark, source)
    return V.check_members(s.raw, "skills", R.member_rules(s.catalog, *STAFF, "skills"), True)


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    s = staff(spark, source)
    return V.check_unique(s.cast, R.key_rules(s.catalog, *STAFF), s.spec)


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    s = staff(spark, source)
    return V.check_foreign_keys(s.cast, R.foreign_key_rules(s.catalog, *STAFF), s.spec)


def check_blob_size(spark: SparkSession, source: str) -> DataFrame:
    return V.check_blob_size(staff(spark, source).raw)


def partition_key(spark: SparkSession, source: str) -> DataFrame:
    """Partition keys of hired (epoch, year, day of month, day number) per exported row."""
    return L.partition_keys(_cast_with_raw_id(staff(spark, source)))


def _cast_with_raw_id(s) -> DataFrame:
    """Cast rows whose ``id`` is the exported (bigint) id rather than the cast one."""
    from ..operators.convert import cast_columns
    spec = R.TableSpec(s.spec.schema, s.spec.table,
                       tuple(c for c in s.spec.columns if c.name.lower() != "id"))
    return cast_columns(s.raw, spec, keep=("server", "id"))


def _routed(spark, source, scheme) -> DataFrame:
    s = staff(spark, source)
    return L.route(s.cast, scheme, s.spec)


def route_list(spark: SparkSession, source: str) -> DataFrame:
    return L.count_routed(_routed(spark, source, list_scheme()))


def route_range(spark: SparkSession, source: str) -> DataFrame:
    return L.count_routed(_routed(spark, source, range_scheme()))


def route_hash(spark: SparkSession, source: str) -> DataFrame:
    return L.count_routed(_routed(spark, source, hash_scheme()))


def route_subpartitions(spark: SparkSession, source: str) -> DataFrame:
    """Rows and exact salary total per (partition, subpartition) of the year scheme."""
    routed = _routed(spark, source, year_scheme())
    return (routed.groupBy("partition_name", "subpartition_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("salary").cast("decimal(18,2)").alias("salary_total")))


def assign_identity(spark: SparkSession, source: str) -> DataFrame:
    """Missing ids numbered per server from the source's next auto-increment value."""
    return staff(spark, source).numbered.select("server", "id", "had_id", "extracted_at",
                                                "last_update")


def cluster_by_index(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Rewrite the export in (store_id, hired DESC) order; returns the rows read back."""
    s = staff(spark, source)
    out = target or job_dir(spark, source, "staff_by_store_hired")
    store = F.when(F.col("store_id").between(-2147483648, 2147483647), F.col("store_id"))
    hired = F.when(F.col("hired").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                   F.col("hired").try_cast("date"))
    L.cluster_by_index(s.raw, [(store, False), (hired, True)], out)
    from ..sources.schemas import STAFF_SCHEMA
    return spark.read.schema(STAFF_SCHEMA).parquet(out).select(*s.raw.columns)


def write_partitioned(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write routed rows under partition folders; returns rows per folder read back."""
    s = staff(spark, source)
    out = target or job_dir(spark, source, "staff_by_year")
    routed = _routed_raw(s)
    L.write_partitioned(routed.filter(~F.col("route_rejected")).drop("route_rejected"), out)
    back = spark.read.parquet(out)
    return back.groupBy("partition_name", "subpartition_name").agg(F.count(F.lit(1)).alias("rows"))


def _routed_raw(s) -> DataFrame:
    """Raw rows with the partition names the year scheme gives their cast hired date."""
    from ..functions.values import valid_date
    keyed = s.raw.withColumn("_hired", valid_date(F.col("hired")))
    spec = R.TableSpec(s.spec.schema, s.spec.table, (R.ColumnSpec("_hired", 0, "date", "date", None),))
    scheme = L.scheme_literal("RANGE", "year(`_hired`)", _year_parts(), sub_key="to_days(`_hired`)")
    return L.route(keyed, scheme, spec).drop("_hired")


def _year_parts():
    parts, lo = [], None
    for name, hi in STAFF_YEAR_SCHEME:
        parts.append({"name": name, "lo": lo, "hi": hi,
                      "subs": [f"{name}sp{i}" for i in range(STAFF_YEAR_SUBPARTITIONS)]})
        lo = hi
    return parts

"""Declared schemas of the raw catalog tables and of the staff export.

The catalog tables mirror MySQL's ``information_schema`` with lower-case
names and a leading ``server`` column (the host name of the source server).
Reading with a declared schema means nothing is inferred from data and a file
whose columns do not fit is detected at read time.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATALOG_SCHEMAS: dict[str, T.StructType] = {
    "src_schemata": _struct(
        ("server", S), ("schema_name", S), ("default_character_set_name", S),
        ("default_collation_name", S), ("sql_path", S)),
    "src_tables": _struct(
        ("server", S), ("table_schema", S), ("table_name", S), ("table_type", S),
        ("engine", S), ("table_rows", L), ("data_length", L), ("index_length", L),
        ("auto_increment", L), ("create_time", TS), ("table_collation", S),
        ("table_comment", S), ("view_definition", S)),
    "src_columns": _struct(
        ("server", S), ("table_schema", S), ("table_name", S), ("column_name", S),
        ("ordinal_position", I), ("column_default", S), ("is_nullable", S),
        ("data_type", S), ("character_maximum_length", L), ("numeric_precision", L),
        ("numeric_scale", L), ("datetime_precision", I), ("column_type", S),
        ("column_key", S), ("extra", S), ("column_comment", S)),
    "src_constraints": _struct(
        ("server", S), ("constraint_schema", S), ("constraint_name", S),
        ("table_name", S), ("constraint_type", S), ("enforced", S), ("check_clause", S),
        ("update_rule", S), ("delete_rule", S), ("referenced_table_name", S)),
    "src_key_columns": _struct(
        ("server", S), ("constraint_schema", S), ("constraint_name", S),
        ("table_schema", S), ("table_name", S), ("column_name", S),
        ("ordinal_position", L), ("position_in_unique_constraint", L),
        ("referenced_table_schema", S), ("referenced_table_name", S),
        ("referenced_column_name", S)),
    "src_statistics": _struct(
        ("server", S), ("table_schema", S), ("table_name", S), ("non_unique", I),
        ("index_name", S), ("seq_in_index", I), ("column_name", S), ("collation", S),
        ("cardinality", L), ("sub_part", L), ("nullable", S), ("index_type", S),
        ("is_visible", S), ("expression", S), ("index_pages", L)),
    "src_partitions": _struct(
        ("server", S), ("table_schema", S), ("table_name", S), ("partition_name", S),
        ("subpartition_name", S), ("partition_ordinal_position", I),
        ("subpartition_ordinal_position", I), ("partition_method", S),
        ("subpartition_method", S), ("partition_expression", S),
        ("subpartition_expression", S), ("partition_description", S), ("table_rows", L)),
    "src_routines": _struct(
        ("server", S), ("routine_schema", S), ("routine_name", S), ("specific_name", S),
        ("routine_type", S), ("dtd_identifier", S), ("routine_body", S),
        ("routine_definition", S), ("is_deterministic", S), ("sql_data_access", S),
        ("created", TS), ("definer", S)),
    "src_parameters": _struct(
        ("server", S), ("specific_schema", S), ("specific_name", S),
        ("ordinal_position", L), ("parameter_mode", S), ("parameter_name", S),
        ("dtd_identifier", S), ("routine_type", S)),
    "src_triggers": _struct(
        ("server", S), ("trigger_schema", S), ("trigger_name", S),
        ("event_manipulation", S), ("event_object_schema", S), ("event_object_table", S),
        ("action_order", L), ("action_statement", S), ("action_orientation", S),
        ("action_timing", S), ("created", TS)),
    "src_grants": _struct(
        ("server", S), ("grantee", S), ("table_schema", S), ("table_name", S),
        ("column_name", S), ("privilege_type", S), ("is_grantable", S)),
}

CATALOG_TABLES: tuple[str, ...] = tuple(CATALOG_SCHEMAS)

# Columns that servers before MySQL 8.0 (5.7, MariaDB) do not have; a snapshot
# fills them with these values so later jobs see one shape.
OPTIONAL_COLUMNS: dict[str, dict[str, str | None]] = {
    "src_statistics": {"is_visible": "YES", "expression": None},
}

STAFF_SCHEMA = _struct(
    ("server", S), ("id", L), ("first_name", S), ("last_name", S), ("email", S),
    ("hired", S), ("separated", S), ("job_code", L), ("store_id", L), ("manager_id", L),
    ("grade", S), ("skills", S), ("salary", S), ("photo", T.BinaryType()),
    ("last_update", TS), ("extracted_at", TS))

STAFF_COLUMNS: tuple[str, ...] = tuple(f.name for f in STAFF_SCHEMA.fields)

# Rows of all other tables: one text per column, in the order of the columns.
EXPORT_SCHEMA = T.StructType([
    T.StructField("server", S), T.StructField("table_schema", S), T.StructField("table_name", S),
    T.StructField("fields", T.ArrayType(S))])

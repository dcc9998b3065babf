"""Sync one keyed mirror table per entity from its nightly full extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from opsloom.functions.columns import deduplicate_column_names, named
from opsloom.functions.times import time_literal
from opsloom.functions.variants import get_variant_field
from opsloom.operators.flatten import FlatField, discover_fields
from opsloom.operators.projection import conform_to_schema, project, union_by_name
from opsloom.operators.versions import last_per_key
from opsloom.session import run_concurrently
from opsloom.sinks.definition import TableDefinition
from opsloom.sinks.merging import append_unseen
from opsloom.sinks.quarantine import quarantine
from opsloom.sinks.table import Table, Warehouse, table_name
from opsloom.sources.offset_pages import OffsetScans

KEY = "sys_id"
_INGESTION_ORDER_COLUMNS = ("last_seen_at", "_page_id", "_position")
_METADATA_SCHEMA = (
    "last_seen_at timestamp_ntz, deleted_at timestamp_ntz, _page_id long, _position int"
)
_FIELD_VALUES_SCHEMA = (
    "entity string, sys_id string, field_name string, field_value string, "
    "last_seen_at timestamp_ntz, deleted_at timestamp_ntz"
)


def mirror_entities(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert all complete runs into `mirror_<entity>` tables and return one row per stored value.

    The latest record per key replaces the whole row. A key missing from a later run is
    soft-deleted, with that run's time as `deleted_at`. Incomplete runs are logged to `failed_scans`
    and skipped, and records without a key are quarantined in `unkeyed_records`. Reapplying a run
    is idempotent.
    """
    scans = OffsetScans(pages)
    record = F.col("record")
    runs = scans.complete_runs()
    applied_runs = warehouse.table("mirrored_runs").create(
        TableDefinition(runs.schema, runs.columns)
    )
    records, _, _ = run_concurrently(
        warehouse.spark,
        lambda: scans.records(runs).withColumn(
            KEY, get_variant_field(record, [KEY], "string")
        ),
        lambda: scans.report_failures(warehouse.table("failed_scans")),
        lambda: append_unseen(applied_runs, runs),
    )
    is_string_key = F.schema_of_variant(get_variant_field(record, [KEY])) == "STRING"
    has_key = (is_string_key & (F.col(KEY) != "")).eqNullSafe(True)
    quarantine_keys = ("entity", "run_at", "page_id", "position")
    unkeyed = project(
        records.filter(~has_key), *quarantine_keys, record=F.to_json(record)
    )
    run_history = applied_runs.read().join(pages.select("entity").distinct(), "entity")
    fields_by_entity, entity_run_times, _ = run_concurrently(
        warehouse.spark,
        lambda: discover_fields(records.filter(has_key), F.col("entity")),
        run_history.groupBy("entity")
        .agg(F.sort_array(F.collect_set("run_at")))
        .collect,
        lambda: quarantine(
            warehouse.table("unkeyed_records"), unkeyed, quarantine_keys
        ),
    )

    def sync_entity(entity: str, run_times: Sequence[datetime]) -> DataFrame:
        table = warehouse.table(table_name("mirror", entity))
        entity_records = records.filter(has_key & (F.col("entity") == entity))
        if not table.has_data():
            is_first_run = F.col("run_at") == time_literal(run_times[0])
            _upsert_records(
                table,
                entity_records.filter(is_first_run),
                fields_by_entity.get(entity, ()),
                run_times[:1],
            )
            entity_records = entity_records.filter(~is_first_run)
        _upsert_records(
            table, entity_records, fields_by_entity.get(entity, ()), run_times
        )
        return _read_field_values(table).withColumn("entity", F.lit(entity))

    empty_df = warehouse.spark.createDataFrame([], _FIELD_VALUES_SCHEMA).limit(0)
    mirrors = run_concurrently(
        warehouse.spark, *[partial(sync_entity, *row) for row in entity_run_times]
    )
    return union_by_name(empty_df, *mirrors)


def _upsert_records(
    table: Table,
    records: DataFrame,
    fields: Sequence[FlatField],
    run_times: Sequence[datetime],
) -> None:
    """Upsert `records` by rewriting the whole table, since a full extract affects every row."""
    column_by_field = _evolve_schema(table, [field.name for field in fields])
    values = [
        field.read(F.col("record"), "string").alias(column_by_field[field.name])
        for field in fields
        if field.name != KEY
    ]
    incoming = records.withColumnsRenamed(
        dict(zip(("run_at", "page_id", "position"), _INGESTION_ORDER_COLUMNS))
    )
    existing = table.read()
    combined = existing.union(
        conform_to_schema(
            incoming.select(KEY, *_INGESTION_ORDER_COLUMNS, *values), existing.schema
        )
    )
    runs = F.array(*map(time_literal, run_times))
    next_run = F.get(F.filter(runs, lambda run_at: run_at > F.col("last_seen_at")), 0)
    table.overwrite(
        last_per_key(combined, [KEY], _INGESTION_ORDER_COLUMNS).withColumn(
            "deleted_at", next_run
        )
    )


def _evolve_schema(table: Table, field_names: Sequence[str]) -> dict[str, str]:
    """Add columns for new fields to `table` and return the field-to-column mapping.

    Column metadata stores the original field name, since a name collision may force a rename.
    """

    def build_struct_field(name: str, field_name: str) -> StructField:
        return StructField(name, StringType(), metadata={"field": field_name})

    base_schema = StructType(
        [build_struct_field(KEY, KEY), *StructType.fromDDL(_METADATA_SCHEMA)]
    )
    schema = table.create(TableDefinition(base_schema, [KEY])).definition.schema
    column_by_field = {
        column.metadata["field"]: column.name for column in schema if column.metadata
    }
    new_fields = [name for name in field_names if name not in column_by_field]
    new_columns = deduplicate_column_names(new_fields, schema.names)
    table.add_columns(
        StructType(list(map(build_struct_field, new_columns, new_fields)))
    )
    return column_by_field | dict(zip(new_fields, new_columns))


def _read_field_values(table: Table) -> DataFrame:
    values = [
        F.struct(
            F.lit(field_name).alias("field_name"),
            named(column_name).alias("field_value"),
        )
        for field_name, column_name in _evolve_schema(table, ()).items()
    ]
    rows = table.read().select(
        KEY, F.inline(F.array(*values)), "last_seen_at", "deleted_at"
    )
    return rows.filter(F.col("field_value").isNotNull())

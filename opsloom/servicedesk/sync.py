"""Sync polled records into each entity's warehouse table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsloom.functions.columns import deduplicate_column_names
from opsloom.functions.text import SHORT_TEXT_LENGTH
from opsloom.operators.joins import lookup
from opsloom.operators.projection import alias_columns, select_fields
from opsloom.operators.versions import last_per_key
from opsloom.servicedesk.cleaning import expand_value_display, build_load_columns
from opsloom.servicedesk.entities import Entity
from opsloom.servicedesk.records import (
    DELIVERY_ARRIVAL,
    PAGE_ARRIVAL,
    UPDATED,
    ArrivalColumns,
    discover_pairs,
    get_pair_fields,
    parse_pair_timestamp,
    value,
)
from opsloom.session import run_concurrently, stage
from opsloom.sinks.definition import (
    LOAD_TIMESTAMP_COLUMN,
    TableDefinition,
    define_table,
)
from opsloom.sinks.merging import append_unseen, upsert_if_newer
from opsloom.sinks.quarantine import (
    OTHER,
    REJECT_REASON_COLUMN,
    TRUNCATION,
    quarantine,
    get_quarantine_table,
)
from opsloom.sinks.table import Table
from opsloom.sources.envelopes import (
    bad_pages,
    get_last_successful_attempts,
    parse_pages,
    page_records,
)

# Stored with each row so an upsert can tell whether an incoming delivery of the same key is newer.
RANK_COLUMN = "_rank"


def updated_within(look_back: timedelta, polled_at: Column) -> Column:
    """Return whether a record was updated at or after `polled_at - look_back`."""
    return parse_pair_timestamp(UPDATED) >= polled_at - F.lit(look_back)


def filter_polled(
    records: DataFrame, entity: Entity, arrival: ArrivalColumns = DELIVERY_ARRIVAL
) -> DataFrame:
    """Keep records updated within the lookback window or matching `entity.always_when`."""
    condition = updated_within(entity.look_back, arrival.column(arrival.polled_at))
    if entity.always_when:
        field, expected_value = entity.always_when
        condition |= value(field) == expected_value
    return records.filter(condition)


def sync_records(
    records: DataFrame,
    entity: Entity,
    table: Table,
    arrival: ArrivalColumns = DELIVERY_ARRIVAL,
    *,
    dry_run: bool = False,
) -> DataFrame:
    """Upsert the latest polled delivery for each key and return the table.

    A dry run returns the rows that would be loaded and writes nothing.
    """
    polled_records = filter_polled(records, entity, arrival)
    rank_columns = arrival.sequence()
    if dry_run:
        return _deduplicate_by_rank(polled_records, entity, arrival, rank_columns).drop(
            RANK_COLUMN
        )
    merge_records(polled_records, entity, table, arrival, rank_columns)
    return read_synced_rows(table)


def sync_pages(
    pages: DataFrame, entity: Entity, table: Table, *, dry_run: bool = False
) -> DataFrame:
    """Parse an entity's raw API pages, discover their fields and load them with `sync_records`.

    Uses the last successful attempt per page. Invalid pages are quarantined in `<table>_bad_pages`.
    """
    parsed_pages = parse_pages(pages)
    valid_pages = get_last_successful_attempts(
        parsed_pages, ["run_at", "scan_id", "page_offset"]
    )
    if not dry_run:
        valid_pages, _ = run_concurrently(
            table.spark,
            lambda: stage(valid_pages),
            lambda: quarantine_pages(parsed_pages, table),
        )
    arrival_by_run = replace(PAGE_ARRIVAL, order=("run_at", *PAGE_ARRIVAL.order))
    pairs = discover_pairs(page_records(valid_pages), entity.required_fields)
    return sync_records(pairs, entity, table, arrival_by_run, dry_run=dry_run)


def quarantine_pages(parsed_pages: DataFrame, table: Table) -> None:
    """Write invalid pages to the `<table>_bad_pages` quarantine table."""
    quarantine(table.companion("bad_pages"), bad_pages(parsed_pages), ["page_id"])


def merge_records(
    records: DataFrame,
    entity: Entity,
    table: Table,
    arrival: ArrivalColumns,
    rank_columns: Sequence[Column],
) -> None:
    """Clean records and upsert them into `table`, keeping the highest-ranked row per key.

    Creates the table if needed and evolves its schema to add new fields. Records with invalid keys
    are quarantined with only their key and ingestion metadata, which avoids rereading their text.
    """
    rows = _deduplicate_by_rank(records, entity, arrival, rank_columns)
    stored_names = {name.lower(): name for name in rows.columns}
    lookup_columns = [
        stored_names[n.lower()]
        for n in entity.lookup_columns
        if n.lower() in stored_names
    ]
    table.create(
        define_table(rows.schema, [entity.key], lookup_columns, native_types=True)
    )
    table.add_columns(rows.schema)
    rejected = records.select(
        *map(arrival.column, dict.fromkeys([*arrival.order, arrival.polled_at])),
        value(entity.key).alias(entity.key),
        _key_reject_reason(entity).alias(REJECT_REASON_COLUMN),
    ).filter(F.col(REJECT_REASON_COLUMN).isNotNull())
    run_concurrently(
        table.spark,
        lambda: upsert_if_newer(table, rows, [RANK_COLUMN]),
        lambda: quarantine(get_quarantine_table(table), rejected, arrival.order),
    )


def read_synced_rows(table: Table) -> DataFrame:
    """Read an entity's table without the internal rank column."""
    return table.read().drop(RANK_COLUMN)


def _key_reject_reason(entity: Entity) -> Column:
    length = F.coalesce(F.length(value(entity.key)), F.lit(0))
    return F.when(length > SHORT_TEXT_LENGTH, TRUNCATION).when(length == 0, OTHER)


def _deduplicate_by_rank(
    records: DataFrame,
    entity: Entity,
    arrival: ArrivalColumns,
    rank_columns: Sequence[Column],
) -> DataFrame:
    """Return the highest-ranked record per valid key, in the target table's schema.

    Deduplication runs first to avoid cleaning rows that would be discarded.
    """
    key_name, timestamp_name, rank_name = deduplicate_column_names(
        ["_key", LOAD_TIMESTAMP_COLUMN, RANK_COLUMN], records.columns
    )
    internal_columns = {
        key_name: value(entity.key),
        timestamp_name: arrival.column(arrival.polled_at),
        rank_name: F.struct(*rank_columns),
    }
    valid_records = records.filter(_key_reject_reason(entity).isNull()).withColumns(
        internal_columns
    )
    if entity.fields:
        valid_records = select_fields(
            valid_records, [*entity.required_fields, *internal_columns]
        )
    metadata_columns = {
        entity.key: F.col(key_name),
        LOAD_TIMESTAMP_COLUMN: F.col(timestamp_name),
        RANK_COLUMN: F.col(rank_name),
    }
    columns = build_load_columns(records, entity) | metadata_columns
    return last_per_key(valid_records, [key_name], [rank_name]).select(
        *alias_columns(columns)
    )


def archive_deliveries(records: DataFrame, entity: Entity, table: Table) -> DataFrame:
    """Append each delivery once, uncleaned, to a table clustered for lookups, and return it."""
    flattened_columns = expand_value_display(get_pair_fields(records))
    rows = records.select(
        *DELIVERY_ARRIVAL.order,
        DELIVERY_ARRIVAL.polled_at,
        *alias_columns(flattened_columns),
    )
    table.create(
        TableDefinition(rows.schema, DELIVERY_ARRIVAL.order, entity.lookup_columns)
    )
    append_unseen(table, rows)
    return table.read()


def find_missed_changes(records: DataFrame, entity: Entity) -> DataFrame:
    """Find keys left `missing` or `stale` because updates fell outside the lookback window."""
    key, updated_at = entity.key, F.col("updated_at")
    on_time_delivery_id = F.when(
        updated_within(entity.look_back, F.col("polled_at")), F.col("delivery_id")
    )
    versions = (
        records.filter(_key_reject_reason(entity).isNull())
        .groupBy(
            value(key).alias(key), parse_pair_timestamp(UPDATED).alias("updated_at")
        )
        .agg(F.max(on_time_delivery_id).alias("synced_delivery"))
    )
    out_of_sync_keys = (
        versions.groupBy(key)
        .agg(
            F.max(updated_at).alias("newest_at"),
            F.max_by(updated_at, "synced_delivery").alias("synced_at"),
        )
        .filter(~F.col("synced_at").eqNullSafe(F.col("newest_at")))
    )
    never_synced = F.col("synced_at").isNull()
    return (
        lookup(versions, out_of_sync_keys, [key], "inner")
        .filter(never_synced | (updated_at > F.col("synced_at")))
        .withColumn("problem", F.when(never_synced, "missing").otherwise("stale"))
        .groupBy(key, "problem", "newest_at", "synced_at")
        .agg(F.count(updated_at).alias("missed_versions"))
    )

"""Streaming jobs that maintain service desk tables from record deliveries and API pages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsloom.functions.text import blank_to_null
from opsloom.functions.times import time_bucket
from opsloom.operators.joins import lookup
from opsloom.operators.projection import project
from opsloom.servicedesk.entities import Entity
from opsloom.servicedesk.records import (
    DELIVERY_ARRIVAL,
    KEY,
    PAGE_ARRIVAL,
    UPDATED,
    ArrivalColumns,
    discover_pairs,
    parse_pair_timestamp,
    value,
)
from opsloom.servicedesk.sync import merge_records, quarantine_pages
from opsloom.session import cached, run_concurrently
from opsloom.sinks.definition import TableDefinition
from opsloom.sinks.merging import append_unseen, read_matching_rows
from opsloom.sinks.table import LoadId, Table
from opsloom.sources.envelopes import parse_pages, page_records
from opsloom.streaming.runner import start


def _upsert_latest_records(
    records: DataFrame, entity: Entity, table: Table, arrival: ArrivalColumns
) -> None:
    order_by = [parse_pair_timestamp(UPDATED).alias("updated_at"), *arrival.sequence()]
    merge_records(records, entity, table, arrival, order_by)


def sync_deliveries(
    deliveries: DataFrame, entity: Entity, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each key into an entity's table, regardless of arrival order."""

    def merge_batch(batch_df: DataFrame, _: LoadId) -> None:
        _upsert_latest_records(batch_df, entity, table, DELIVERY_ARRIVAL)

    return start(deliveries, table, merge_batch, interval)


def sync_landed_pages(
    pages: DataFrame, entity: Entity, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Sync raw pages like `sync_deliveries`, adding new columns and quarantining invalid pages."""

    def upsert_valid_pages(parsed_pages: DataFrame) -> None:
        records = discover_pairs(page_records(parsed_pages), entity.required_fields)
        _upsert_latest_records(records, entity, table, PAGE_ARRIVAL)

    def merge_batch(batch_df: DataFrame, _: LoadId) -> None:
        with cached(parse_pages(batch_df)) as parsed_pages:
            run_concurrently(
                table.spark,
                lambda: upsert_valid_pages(parsed_pages),
                lambda: quarantine_pages(parsed_pages, table),
            )

    return start(pages, table, merge_batch, interval)


def log_sla_changes(
    sla_records: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Append each change to an SLA timer's stage or breach flag, ignoring duplicate deliveries."""
    changes = project(
        sla_records.filter(value(KEY) != ""),
        sys_id=value(KEY),
        updated_at=parse_pair_timestamp(UPDATED),
        stage=blank_to_null(value("stage")),
        has_breached=blank_to_null(value("has_breached")),
        day=parse_pair_timestamp(UPDATED).cast("date"),
    ).filter(F.col("updated_at").isNotNull())
    table.create(TableDefinition(changes.schema, changes.columns, partition="day"))

    def append_batch(batch_df: DataFrame, _: LoadId) -> None:
        with cached(batch_df.distinct()) as deduplicated_df:
            append_unseen(table, deduplicated_df)

    return start(changes, table, append_batch, interval)


def notify_breaches(
    sla_records: DataFrame,
    task_records: DataFrame,
    table: Table,
    tolerance: timedelta = timedelta(hours=24),
    interval: str | None = None,
) -> StreamingQuery:
    """Append one notification per breached SLA and task assignee within `tolerance` of the breach.

    Both streams are stored in `<table>_sightings`, aggregated to the first and last event time per
    task, SLA or assignee, and time bucket of width `tolerance`. Events in the same bucket always
    match, and adjacent buckets are compared by their closest timestamps, so no matches are lost.
    """
    breaches = sla_records.filter(value("has_breached") == "true")
    events = _build_task_events(breaches, "task", KEY, is_breach=True).unionByName(
        _build_task_events(task_records, KEY, "assigned_to", is_breach=False)
    )
    events_table = table.companion("sightings")

    def append_notifications(batch_df: DataFrame, load_id: LoadId) -> None:
        bucketed_events = batch_df.groupBy(
            "is_breach",
            "task_id",
            "party",
            time_bucket(F.col("at"), tolerance).alias("cell"),
        ).agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
        with cached(
            bucketed_events.withColumn("day", _bucket_start_date(tolerance))
        ) as new_events:
            events_table.create(
                TableDefinition(new_events.schema, partition="day")
            ).append(new_events, load_id)
            with cached(
                _build_breach_notifications(new_events, events_table, tolerance)
            ) as notifications:
                table.create(
                    TableDefinition(notifications.schema, notifications.columns)
                )
                append_unseen(table, notifications)

    return start(events, table, append_notifications, interval)


def _build_task_events(
    records: DataFrame, task_field: str, party_field: str, *, is_breach: bool
) -> DataFrame:
    return project(
        records.filter((value(task_field) != "") & (value(party_field) != "")),
        is_breach=F.lit(is_breach),
        task_id=value(task_field),
        party=value(party_field),
        at=parse_pair_timestamp(UPDATED),
    ).filter(F.col("at").isNotNull())


def _bucket_start_date(width: timedelta) -> Column:
    return F.date_from_unix_date(
        F.floor(F.col("cell") * (width / timedelta(days=1))).cast("int")
    )


def _build_breach_notifications(
    new_events: DataFrame, events_table: Table, tolerance: timedelta
) -> DataFrame:
    """Join new events to all events from the other stream in the same or adjacent time buckets."""
    probes = project(
        new_events,
        "task_id",
        is_breach=~F.col("is_breach"),
        cell=F.explode(F.sequence(F.col("cell") - 1, F.col("cell") + 1)),
        new_party=F.col("party"),
        earliest=F.col("first_at") - F.lit(tolerance),
        latest=F.col("last_at") + F.lit(tolerance),
    )
    candidate_events = read_matching_rows(
        events_table,
        project(probes, day=_bucket_start_date(tolerance)).distinct(),
        ["day"],
    )
    return (
        lookup(candidate_events, probes, ["task_id", "is_breach", "cell"], "inner")
        .filter("last_at >= earliest AND first_at <= latest")
        .selectExpr(
            "if(is_breach, party, new_party) AS sla_id",
            "task_id",
            "if(is_breach, new_party, party) AS assigned_to",
        )
        .distinct()
    )

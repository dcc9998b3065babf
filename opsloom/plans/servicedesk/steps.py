"""Individual steps of the service-desk sync, each applied to all deliveries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession

from opsloom.functions import text
from opsloom.operators.projection import project
from opsloom.servicedesk import cleaning, sync, tasks
from opsloom.servicedesk.entities import TASK_SLAS, TASKS, Entity
from opsloom.servicedesk.records import (
    KEY,
    UPDATED,
    get_pair_fields,
    parse_pair_timestamp,
    value,
)
from opsloom.sinks.table import Warehouse
from opsloom.sources.landing import read_table


def filter_updated_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task deliveries updated within their poll's lookback window."""
    return _select_polled_versions(read_table(spark, data_dir, "task_records"), TASKS)


def filter_open_or_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SLA timer deliveries that are in progress or within their poll's lookback window."""
    return _select_polled_versions(
        read_table(spark, data_dir, "sla_records"), TASK_SLAS
    )


def _select_polled_versions(records: DataFrame, entity: Entity) -> DataFrame:
    version_columns = {KEY: value(KEY), "updated_at": parse_pair_timestamp(UPDATED)}
    return project(
        sync.filter_polled(records, entity),
        "delivery_id",
        "polled_at",
        **version_columns,
    )


def expand_value_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each pair in the task deliveries into raw value and display value columns."""
    return _expand_task_pairs(spark, data_dir, lambda column, _: column)


def truncate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task deliveries after the first cleaning step: truncating text to its column width."""
    return _expand_task_pairs(spark, data_dir, text.truncate_text)


def strip_non_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task deliveries after the second cleaning step: removing non-ASCII characters."""
    return _expand_task_pairs(
        spark,
        data_dir,
        lambda column, limit: text.strip_non_ascii(text.truncate_text(column, limit)),
    )


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task deliveries after the last cleaning step: converting empty strings to null."""
    return _expand_task_pairs(spark, data_dir, text.clean_text)


def _expand_task_pairs(
    spark: SparkSession, data_dir: str, transform: Callable[[Column, int], Column]
) -> DataFrame:
    records = read_table(spark, data_dir, "task_records")
    flattened_columns = cleaning.expand_value_display(
        get_pair_fields(records.drop(KEY)),
        lambda column, field: transform(column, TASKS.text_limit(field)),
    )
    return project(records, "delivery_id", **flattened_columns)


def utc_to_local(
    spark: SparkSession, data_dir: str, *, zone: str = TASKS.zone
) -> DataFrame:
    """Convert each task delivery's timestamps from UTC to local time in `zone`."""
    local_times = cleaning.local_time_columns(replace(TASKS, zone=zone))
    return project(
        read_table(spark, data_dir, "task_records"), "delivery_id", **local_times
    )


def parse_display_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates from the display values of each SLA timer delivery's time fields."""
    date_columns = cleaning.display_date_columns(TASK_SLAS.time_fields)
    return project(
        read_table(spark, data_dir, "sla_records"), "delivery_id", **date_columns
    )


def project_load_columns(
    spark: SparkSession, data_dir: str, *, entity: Entity = TASKS
) -> DataFrame:
    """Project each task delivery to the columns loaded into the warehouse."""
    records = read_table(spark, data_dir, "task_records")
    return project(
        records, "delivery_id", **cleaning.build_load_columns(records, entity)
    )


def select_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Sequence[str] = ("number", "state", "short_description"),
) -> DataFrame:
    """Return the task load columns for `fields`, always including the key and time fields."""
    return project_load_columns(spark, data_dir, entity=replace(TASKS, fields=fields))


def write_clustered(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Archive all SLA timer deliveries in `task_sla_deliveries`, clustered for lookups by time."""
    table = Warehouse(spark, output).table("task_sla_deliveries")
    return sync.archive_deliveries(
        read_table(spark, data_dir, "sla_records"), TASK_SLAS, table
    )


def ordered_page(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    offset: int = 0,
    limit: int = tasks.PAGE_SIZE,
) -> DataFrame:
    """Save the numbered tasks to `ordered_task` and return the page for `offset` and `limit`."""
    ordered = tasks.ordered_pages(read_table(spark, data_dir, "task_records"))
    return tasks.ordered_page(
        Warehouse(spark, output).save("ordered_task", ordered), offset, limit
    )

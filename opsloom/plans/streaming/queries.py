"""Streaming jobs that process all available landing files and return their target table.

Rerunning a job with the same `output` reads only files that arrived since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsloom.finance.job_cards import JOB_KEY
from opsloom.plans.network.inputs import read_sources
from opsloom.servicedesk.entities import TASK_SLAS, TASKS, USERS
from opsloom.servicedesk.sync import read_synced_rows
from opsloom.sinks.table import Warehouse
from opsloom.sources.envelopes import filter_pages
from opsloom.sources.landing import stream_table
from opsloom.streaming import finance, network, servicedesk


def stream_sync_tasks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert task deliveries into `live_task`, keeping the latest version per key."""
    table = Warehouse(spark, output).table("live_task")
    deliveries = stream_table(spark, data_dir, "task_records")
    servicedesk.sync_deliveries(deliveries, TASKS, table).awaitTermination()
    return read_synced_rows(table)


def stream_sync(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert SLA timer deliveries into `live_task_sla`, keeping the latest version per key."""
    table = Warehouse(spark, output).table("live_task_sla")
    deliveries = stream_table(spark, data_dir, "sla_records")
    servicedesk.sync_deliveries(deliveries, TASK_SLAS, table).awaitTermination()
    return read_synced_rows(table)


def stream_sync_users(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert users from raw API pages into `live_sys_user` without failing on invalid pages."""
    table = Warehouse(spark, output).table("live_sys_user")
    pages = filter_pages(stream_table(spark, data_dir, "api_pages"), "poll", USERS.name)
    servicedesk.sync_landed_pages(pages, USERS, table).awaitTermination()
    return read_synced_rows(table)


def stream_sla_change_log(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate overlapping SLA polls into `sla_change_log`, with one row per change."""
    table = Warehouse(spark, output).table("sla_change_log")
    deliveries = stream_table(spark, data_dir, "sla_records")
    servicedesk.log_sla_changes(deliveries, table).awaitTermination()
    return table.read().drop("day")


def stream_breach_notices(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Join SLA breaches to their tasks and write each to `breach_notice` once per assignee."""
    table = Warehouse(spark, output).table("breach_notice")
    timers = stream_table(spark, data_dir, "sla_records")
    tasks = stream_table(spark, data_dir, "task_records")
    servicedesk.notify_breaches(timers, tasks, table).awaitTermination()
    return table.read()


def stream_daily_availability(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally update each device's daily availability in `daily_availability`."""
    table = Warehouse(spark, output).table("daily_availability")
    pages = stream_table(spark, data_dir, "sample_pages")
    network.keep_daily_availability(
        pages, read_sources(spark, data_dir), table
    ).awaitTermination()
    return table.read()


def stream_outages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Open, close and correct outages in the `outage` table as sample pages arrive."""
    table = Warehouse(spark, output).table("outage")
    pages = stream_table(spark, data_dir, "sample_pages")
    network.keep_outages(pages, read_sources(spark, data_dir), table).awaitTermination()
    return table.read().drop("time_ms", "day")


def stream_alert_storms(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    min_alerts: int = 5,
) -> DataFrame:
    """Maintain all bursts in `alert_burst` and return those with at least `min_alerts` alerts."""
    table = Warehouse(spark, output).table("alert_burst")
    network.stream_alert_bursts(
        stream_table(spark, data_dir, "alerts"), table
    ).awaitTermination()
    return table.read().filter(F.col("alerts") >= min_alerts).drop("day")


def stream_current_job_cards(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update `current_job_card` from new staging rows, using the dimension's versioning rule."""
    table = Warehouse(spark, output).table("current_job_card")
    staged = stream_table(spark, data_dir, "job_card_versions")
    finance.stream_current_versions(
        staged, JOB_KEY, ["description", "status"], table
    ).awaitTermination()
    return table.read()

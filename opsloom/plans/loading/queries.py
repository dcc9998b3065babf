"""Warehouse load jobs, one per load strategy.

The SLA timer jobs load two batches: the history before `cut_off`, with `cut_off` as its load
timestamp, and the later deliveries, with `run_at` as their load timestamp.
"""

from __future__ import annotations

import re
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsloom.functions.text import SHORT_TEXT_LENGTH, blank_to_null
from opsloom.functions.times import time_literal
from opsloom.operators.projection import project, union_by_name
from opsloom.plans import CUT_OFF, RUN_AT
from opsloom.plans.loading.inputs import read_sla_batches
from opsloom.servicedesk.records import DELIVERY_ARRIVAL, KEY, UPDATED, display, value
from opsloom.session import run_concurrently
from opsloom.sinks import loading, quarantine
from opsloom.sinks.definition import LOAD_TIMESTAMP_COLUMN, define_table
from opsloom.sinks.table import LoadId, Table, Warehouse
from opsloom.sources.landing import SCHEMAS, read_table
from opsloom.sources.sql import DEFAULT_CONNECTIONS, query_database, query_tables

PROGRESS_FIELDS = ("stage", "has_breached", "end_time")
TYPED_COLUMNS = """
    sys_id string, label string, amount double, sys_updated_on timestamp_ntz,
    delivery_id bigint, polled_at timestamp_ntz
"""
MONITORING_INVENTORY_SQL = """
    SELECT lower(datasource_name) AS source_name,
           count(DISTINCT device_id) AS devices,
           count(*) AS sources,
           coalesce(sum(instance_count), 0) AS instances,
           count_if(instance_count IS NULL) AS empty_sources
    FROM datasources
    LEFT SEMI JOIN devices USING (device_id)
    LEFT JOIN (
        SELECT datasource_id, count(*) AS instance_count FROM instances GROUP BY datasource_id
    ) USING (datasource_id)
    GROUP BY lower(datasource_name)
"""


def create_keyed_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Load all requests into table `request_log`, deriving each column's type from its role."""
    requests = read_table(spark, data_dir, "api_pages").drop("body")
    definition = define_table(
        requests.schema,
        keys=["page_id", "run_at"],
        lookups=["entity", "http_status"],
        date_keys=["run_at"],
    )
    table = Warehouse(spark, output).table("request_log").create(definition)
    loading.insert_new_keys(table, requests, ["page_id"], run_at)
    return table.read()


def append_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cut_off: datetime = CUT_OFF,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Append every SLA delivery to table `sla_delivery`. The incremental load excludes `percentage`."""
    fields = ("delivery_id", KEY, "stage", "has_breached", "percentage", "end_time")
    history, recent = read_sla_batches(spark, data_dir, cut_off, *fields)
    table = Warehouse(spark, output).table("sla_delivery")
    table.create(define_table(history.schema, native_types=True))
    loading.append_report(table, history, cut_off, load=LoadId.at(cut_off, "history"))
    loading.append_report(
        table,
        recent.select(*reversed(fields)),
        run_at,
        exclude=["percentage"],
        load=LoadId.at(run_at, f"polls since {cut_off}"),
    )
    return table.read()


def insert_new_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cut_off: datetime = CUT_OFF,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Insert the first delivery of each SLA timer into table `sla_first_seen`."""
    history, recent = read_sla_batches(
        spark, data_dir, cut_off, KEY, "delivery_id", *PROGRESS_FIELDS
    )
    table = Warehouse(spark, output).table("sla_first_seen")
    table.create(define_table(history.schema, [KEY], native_types=True, limits={}))
    loading.insert_new_keys(table, history, DELIVERY_ARRIVAL.order, cut_off)
    loading.insert_new_keys(table, recent, DELIVERY_ARRIVAL.order, run_at)
    return table.read()


def update_by_key(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cut_off: datetime = CUT_OFF,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Load the SLA timers known at the cut-off into table `sla_cohort`, then update their progress."""
    fields = (KEY, "task", "percentage", *PROGRESS_FIELDS, "delivery_id")
    history, recent = read_sla_batches(spark, data_dir, cut_off, *fields)
    table = Warehouse(spark, output).table("sla_cohort")
    table.create(define_table(history.schema, [KEY], native_types=True, limits={}))
    loading.insert_new_keys(table, history, DELIVERY_ARRIVAL.order, cut_off)
    loading.update_by_key(
        table, recent.drop("task", "percentage"), DELIVERY_ARRIVAL.order, run_at
    )
    return table.read().drop("delivery_id")


def upsert_composite_key(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cut_off: datetime = CUT_OFF,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Upsert the latest delivery per task and SLA definition, and report the incremental load's actions."""
    keys = ["task", "sla"]
    fields = (*keys, "delivery_id", KEY, *PROGRESS_FIELDS)
    history, recent = read_sla_batches(spark, data_dir, cut_off, *fields)
    table = Warehouse(spark, output).table("sla_by_task")
    table.create(define_table(history.schema, keys, native_types=True, limits={}))
    incremental_load_id = LoadId.at(run_at, f"polls since {cut_off}")
    loading.upsert(
        table, history, DELIVERY_ARRIVAL.order, cut_off, LoadId.at(cut_off, "history")
    )
    loading.upsert(table, recent, DELIVERY_ARRIVAL.order, run_at, incremental_load_id)
    existing_keys = project(
        table.read_before(incremental_load_id), *keys, was_known=F.lit(True)
    )
    action = (
        F.when(F.col("was_known").isNull(), "inserted")
        .when(F.col(LOAD_TIMESTAMP_COLUMN) == time_literal(run_at), "updated")
        .otherwise("untouched")
    )
    return (
        table.read()
        .join(existing_keys, keys, "left")
        .withColumn("action", action)
        .drop("was_known")
    )


def quarantine_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Load SLA deliveries into a typed table and return accepted and rejected rows, with reject reasons."""
    table = _load_typed_table(
        spark, data_dir, Warehouse(spark, output), "task_sla", run_at
    )
    accepted = table.read().select("delivery_id", KEY)
    rejected = (
        quarantine.get_quarantine_table(table)
        .read()
        .select("delivery_id", KEY, quarantine.REJECT_REASON_COLUMN)
    )
    return union_by_name(accepted, rejected).withColumn(KEY, blank_to_null(F.col(KEY)))


def load_error_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Load tasks and SLA timers into typed tables and summarise the rejected rows in `load_errors`."""
    warehouse = Warehouse(spark, output)
    names = ("task", "task_sla")
    tables = run_concurrently(
        spark,
        *[
            partial(_load_typed_table, spark, data_dir, warehouse, name, run_at)
            for name in names
        ],
    )
    rejects = {
        name: quarantine.get_quarantine_table(table).read()
        for name, table in zip(names, tables)
    }
    summary = quarantine.load_error_summary(rejects, KEY, "delivery_id", "polled_at")
    return warehouse.save("load_errors", summary)


def _load_typed_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse,
    name: str,
    run_at: datetime,
) -> Table:
    source_table, label, amount = {
        "task": ("task_records", value("short_description"), value("priority")),
        "task_sla": ("sla_records", display("sla"), value("percentage")),
    }[name]
    source_df = project(
        read_table(spark, data_dir, source_table),
        "delivery_id",
        "polled_at",
        sys_id=value(KEY),
        label=label,
        amount=amount,
        sys_updated_on=value(UPDATED),
    )
    length_limits = {KEY: SHORT_TEXT_LENGTH, "label": SHORT_TEXT_LENGTH}
    table = warehouse.table(f"typed_{name}").create(
        define_table(
            StructType.fromDDL(TYPED_COLUMNS),
            [KEY],
            native_types=True,
            limits=length_limits,
        )
    )
    loading.insert_new_keys(table, source_df, DELIVERY_ARRIVAL.order, run_at)
    return table


def warehouse_query(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    jdbc_url: str | None = None,
    split_by: str | None = None,
    connections: int = DEFAULT_CONNECTIONS,
    sql: str = MONITORING_INVENTORY_SQL,
) -> DataFrame:
    """Run a SQL query against the landing tables and the warehouse tables in `output`.

    If `jdbc_url` is set, the query runs in that database instead. To read a large result over several
    `connections`, set `split_by` to an integer or date column to partition the read on.
    """
    if jdbc_url:
        return query_database(spark, sql, jdbc_url, split_by, connections)
    sql_tokens = set(re.findall(r"\w+", sql.lower()))
    tables = {
        name: read_table(spark, data_dir, name)
        for name in SCHEMAS
        if name in sql_tokens
    }
    if output:
        warehouse = Warehouse(spark, output)
        referenced_names = [
            name for name in warehouse.table_names() if name.lower() in sql_tokens
        ]
        tables |= {name: warehouse.table(name).read() for name in referenced_names}
    return query_tables(spark, sql, tables)

"""Individual loading steps, each run over a full landing table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opsloom.plans import CUT_OFF, RUN_AT
from opsloom.plans.loading.inputs import read_sla_batches
from opsloom.plans.loading.queries import warehouse_query
from opsloom.servicedesk.records import DELIVERY_ARRIVAL, KEY
from opsloom.sinks import loading
from opsloom.sinks.definition import TableDefinition, define_table
from opsloom.sinks.table import LoadId, Warehouse
from opsloom.sources.landing import read_table

ALERTS_PER_DEVICE_SQL = """
    SELECT device_id, display_name, deliveries, last_alert_at
    FROM devices
    JOIN (
        SELECT bigint(device_id) AS device_id, count(*) AS deliveries, max(ts) AS last_alert_at
        FROM alert_log
        GROUP BY 1
    ) USING (device_id)
"""


def audit_stamp(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Add the same load timestamp, `run_at`, to every alert delivery."""
    return loading.with_load_timestamp(read_table(spark, data_dir, "alerts"), run_at)


def create_table_from_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Load all alerts into the unkeyed table `alert_log`, deriving its types from the source schema."""
    alerts = read_table(spark, data_dir, "alerts")
    table = (
        Warehouse(spark, output).table("alert_log").create(define_table(alerts.schema))
    )
    loading.append_report(table, alerts, run_at, load=LoadId.at(run_at, "alerts"))
    return table.read()


def scan_warehouse_query(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    sql: str = ALERTS_PER_DEVICE_SQL,
) -> DataFrame:
    """Load table `alert_log`, then run a SQL query that can join it to the landing tables."""
    location = Warehouse(spark, output).location
    create_table_from_report(spark, data_dir, output=location)
    return warehouse_query(spark, data_dir, output=location, sql=sql)


def insert_select(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append all instances to table `probe`, matching columns by position rather than by name."""
    schema = StructType.fromDDL("probe_id bigint, host_id bigint, label string")
    table = Warehouse(spark, output).table("probe").create(TableDefinition(schema))
    instances = read_table(spark, data_dir, "instances")
    loading.insert_select(
        table, instances.select("instance_id", "device_id", "display_name")
    )
    return table.read()


def upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cut_off: datetime = CUT_OFF,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Upsert each SLA timer's latest stage and percentage into table `sla_progress`, in two batches."""
    fields = (KEY, "stage", "percentage", "delivery_id")
    history, recent = read_sla_batches(spark, data_dir, cut_off, *fields)
    table = Warehouse(spark, output).table("sla_progress")
    table.create(define_table(history.drop("delivery_id").schema, [KEY]))
    loading.upsert(
        table, history, DELIVERY_ARRIVAL.order, cut_off, LoadId.at(cut_off, "history")
    )
    loading.upsert(table, recent, DELIVERY_ARRIVAL.order, run_at)
    return table.read()

"""Monthly per-device network reports for one customer, all customers or a backfill."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsloom.functions.text import blank_to_null
from opsloom.functions.times import report_month_bounds, shift_month, time_literal
from opsloom.network import kpis
from opsloom.network.alerts import alert_count
from opsloom.network.inventory import (
    HOST_STATUS,
    PING,
    PORTS_32_BIT,
    PORTS_64_BIT,
    get_customer_codes,
    devices_by_customer,
    filter_by_properties,
    is_source,
    prefer_source,
    resolve_instances,
)
from opsloom.network.samples import get_samples_between
from opsloom.operators.joins import SizeAwareJoinSide
from opsloom.operators.projection import alias_columns
from opsloom.operators.versions import last_per_key
from opsloom.session import stage
from opsloom.sinks.definition import TableDefinition, define_table
from opsloom.sinks.loading import with_load_timestamp, upsert
from opsloom.sinks.table import LoadId, Table, Warehouse, table_name

REPORTED_SOURCES = (HOST_STATUS, PING, PORTS_64_BIT, PORTS_32_BIT)

# KPIs reported as 0 when there is no data. Availability stays null.
ZERO_FILLED_KPIS = (
    "average_packet_loss",
    "average_latency",
    "alerts",
    "transmit_mb",
    "receive_mb",
    "transmit_utilization",
    "receive_utilization",
)
KPI_COLUMNS = ("availability", *ZERO_FILLED_KPIS)


@dataclass(frozen=True)
class Customer:
    """A customer whose report covers the devices that match `code` and any of `groups`."""

    name: str
    code: str
    groups: Sequence[str]


@dataclass(frozen=True)
class MonitoringData:
    """The inputs of a report.

    With `facts`, the stored result of `samples.metric_facts`, a report reads only the days that it
    covers. Raw pages require a full scan, since any of them may contain late-arriving samples.
    """

    devices: DataFrame
    pages: DataFrame
    sources: DataFrame
    alerts: DataFrame
    facts: DataFrame | None = None


def select_report_instances(sources: DataFrame) -> DataFrame:
    """Select the status probes, ping probes and ports used in a report."""
    return prefer_source(resolve_instances(sources, *REPORTED_SOURCES))


def compute_sample_kpis(
    data: MonitoringData, instances: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compute all sample-based KPIs for `instances`, per device and month, in a single scan.

    If `instances` is small enough to broadcast, other instances' samples are never exploded.
    Otherwise they are aggregated too and then dropped by a shuffle join.
    """
    join_side = SizeAwareJoinSide(instances, "instance_id")
    measures = kpis.PING_MEASURES + kpis.PORT_MEASURES
    start = min(months)
    end = shift_month(max(months), 1)
    if data.facts is None:
        samples = get_samples_between(join_side.thin_out(data.pages), start, end)
        totals = kpis.aggregate_instance_totals(samples, measures)
    else:
        facts = join_side.thin_out(
            data.facts.filter((F.col("day") >= start) & (F.col("day") < end))
        )
        monthly_facts = facts.withColumn("month_start", F.trunc("day", "month"))
        totals = kpis.aggregate_measures(monthly_facts, measures, "month_start")
    is_ping = is_source(PING)
    is_port = is_source(PORTS_64_BIT, PORTS_32_BIT)
    return (
        join_side.join_to(totals)
        .groupBy("device_id", "month_start")
        .agg(
            kpis.percent_up(is_source(HOST_STATUS)).alias("availability"),
            kpis.pooled_mean("packet_loss", is_ping).alias("average_packet_loss"),
            kpis.pooled_mean("latency", is_ping).alias("average_latency"),
            *alias_columns(
                kpis.bandwidth_totals(is_port) | kpis.bandwidth_utilization(is_port)
            ),
        )
    )


def join_device_kpis(
    devices: DataFrame, months: Sequence[date], *kpi_dfs: DataFrame
) -> DataFrame:
    """Left join `kpi_dfs` to one row per device and month, leaving missing KPIs null."""
    report = devices.withColumn("month_start", F.explode(F.lit(list(months))))
    for kpi_df in kpi_dfs:
        report = report.join(kpi_df, ["device_id", "month_start"], "left")
    return report


def kpi_to_double(report: DataFrame) -> DataFrame:
    """Cast all KPIs except availability to double and fill their nulls with 0."""
    zero_filled = {
        n: F.coalesce(F.col(n).cast("double"), F.lit(0.0)) for n in ZERO_FILLED_KPIS
    }
    return report.withColumns(zero_filled)


def report_id(month: date, device_name: Column) -> Column:
    """Build the key of a report row: `dd_MM_yyyy_<device name>`."""
    return F.concat(F.lit(f"{month:%d_%m_%Y}_"), F.coalesce(device_name, F.lit("")))


def compute_raw_kpis(data: MonitoringData, months: Sequence[date]) -> DataFrame:
    """Return the customer code and KPIs per device and month, leaving missing KPIs null."""
    report = join_device_kpis(
        get_customer_codes(data.devices),
        months,
        compute_sample_kpis(data, select_report_instances(data.sources), months),
        alert_count(data.alerts, months),
    )
    return report.select("device_id", "month_start", "customer_code", *KPI_COLUMNS)


def build_device_reports(
    data: MonitoringData, devices: DataFrame, month: date, customer_col: Column
) -> DataFrame:
    """Build a report row for `month` per row of `devices`, with `customer_col` and `device_id`."""
    instances = select_report_instances(data.sources).join(
        devices, "device_id", "left_semi"
    )
    kpi_dfs = compute_sample_kpis(data, instances, [month]), alert_count(
        data.alerts, [month]
    )
    return kpi_to_double(join_device_kpis(devices, [month], *kpi_dfs)).select(
        report_id(month, F.col("name")).alias("report_id"),
        customer_col,
        time_literal(month).alias("report_date"),
        *[blank_to_null(F.col(name)).alias(name) for name in ("name", "display_name")],
        *KPI_COLUMNS,
        "device_id",
    )


def customer_report(data: MonitoringData, customer: Customer, month: date) -> DataFrame:
    """Return one row per device of `customer` with its KPIs for `month`."""
    devices = filter_by_properties(data.devices, customer.code, customer.groups)
    return build_device_reports(
        data, devices, month, F.lit(customer.name).alias("customer_name")
    )


def publish_monthly_report(
    data: MonitoringData, customer: Customer, run_at: datetime, warehouse: Warehouse
) -> DataFrame:
    """Upsert the report for the month before `run_at` into the customer's table and return it.

    Devices with the same name share a `report_id`; the row with the highest `device_id` is kept.
    """
    month, _ = report_month_bounds(run_at)
    report = stage(customer_report(data, customer, month))
    table = warehouse.table(table_name("network_report", customer.code, "A-Z"))
    table.create(
        define_table(report.drop("device_id").schema, keys=["report_id"], limits={})
    )
    upsert(table, report, ["device_id"], run_at)
    return table.read().filter(F.col("report_date") == time_literal(month))


def publish_customer_reports(
    data: MonitoringData,
    groups: Sequence[str],
    customer_codes: Sequence[str],
    run_at: datetime,
    warehouse: Warehouse,
) -> DataFrame:
    """Publish reports like `publish_monthly_report`, for multiple customers in a single scan.

    If `customer_codes` is empty, all customers are included.
    """
    month, _ = report_month_bounds(run_at)
    devices = devices_by_customer(data.devices, groups)
    code_col = F.col("customer_code")
    if customer_codes:
        devices = devices.filter(code_col.isin(*customer_codes))
    report = build_device_reports(data, devices, month, code_col)
    deduplicated = last_per_key(report, ["customer_code", "report_id"], ["device_id"])
    stored = warehouse.merge_apart(
        stage(
            with_load_timestamp(
                deduplicated.select(
                    code_col, *deduplicated.drop(code_col, "device_id").columns
                ),
                run_at,
            )
        ),
        "customer_code",
        ["report_id"],
        lambda code: table_name("customer_report", code, "A-Z"),
    )
    return stored.filter(F.col("report_date") == time_literal(month))


def backfill_reports(
    data: MonitoringData, months: Sequence[date], run_at: datetime, table: Table
) -> DataFrame:
    """Recompute all device KPIs for `months`, overwrite those partitions and return their rows.

    Samples are read once. Each month is then committed separately with its load ID, so a retry with
    the same `run_at` skips completed months, while a different `run_at` rebuilds them.
    """
    load_ids = {month: LoadId.at(run_at, f"backfill of {month}") for month in months}
    if pending_months := [
        month for month in months if not table.includes(load_ids[month])
    ]:
        kpi_df = stage(kpi_to_double(compute_raw_kpis(data, pending_months)))
        table.create(TableDefinition(kpi_df.schema, partition="month_start"))
        for month in pending_months:
            month_df = kpi_df.filter(F.col("month_start") == month)
            table.replace_partitions(month_df, [month], load_ids[month])
    return table.read().filter(F.col("month_start").isin(*months))

"""Network jobs and reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from opsloom.functions.times import month_range
from opsloom.network import (
    alerts,
    capacity,
    gaps,
    incidents,
    inventory,
    kpis,
    latency,
    listings,
    outages,
    profiles,
    refetches,
    report,
    samples,
)
from opsloom.plans import FIRST_DAY, RUN_AT
from opsloom.plans.network.inputs import (
    CUSTOMER,
    FACT_TABLE,
    read_monitoring,
    read_samples,
    read_sources,
    read_status,
)
from opsloom.servicedesk.reviews import service_review
from opsloom.servicedesk.tasks import get_device_tasks
from opsloom.sinks.table import Warehouse
from opsloom.sources.cursor_pages import CursorChains
from opsloom.sources.landing import read_table, read_tables


def monthly_network_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    customer_name: str = CUSTOMER.name,
    customer_code: str = CUSTOMER.code,
    groups: Sequence[str] = CUSTOMER.groups,
    run_at: datetime = RUN_AT,
    facts_in: str | None = None,
) -> DataFrame:
    """Upsert one customer's per-device report for last month into `network_report_<code>`.

    If `facts_in` points to a warehouse populated by `metric_fact_table`, only that month is read.
    """
    return report.publish_monthly_report(
        read_monitoring(spark, data_dir, facts_in),
        report.Customer(customer_name, customer_code, groups),
        run_at,
        Warehouse(spark, output),
    )


def customer_report_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    customer_codes: Sequence[str] = (),
    groups: Sequence[str] = CUSTOMER.groups,
    run_at: datetime = RUN_AT,
    facts_in: str | None = None,
) -> DataFrame:
    """Upsert last month's report into `customer_report_<code>` for each given customer (default: all)."""
    monitoring_data = read_monitoring(spark, data_dir, facts_in)
    warehouse = Warehouse(spark, output)
    return report.publish_customer_reports(
        monitoring_data, groups, customer_codes, run_at, warehouse
    )


def customer_service_review(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each customer's monthly availability, alerts, tasks and SLAs to `service_review`."""
    inputs = read_tables(
        spark, data_dir, "devices", "alerts", "task_records", "sla_records"
    )
    review = service_review(device_availability(spark, data_dir), *inputs)
    return Warehouse(spark, output).save_by("month_start", "service_review", review)


def network_report_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_month: date = FIRST_DAY,
    last_month: date = RUN_AT.date(),
    run_at: datetime = RUN_AT,
    facts_in: str | None = None,
) -> DataFrame:
    """Backfill KPIs for all devices over a range of months, resuming any interrupted run."""
    return report.backfill_reports(
        read_monitoring(spark, data_dir, facts_in),
        month_range(first_month, last_month),
        run_at,
        Warehouse(spark, output).table("network_figures"),
    )


def metric_fact_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write every sample as a typed row to table `metric_facts`, partitioned by day."""
    facts = samples.metric_facts(*read_samples(spark, data_dir))
    return (
        Warehouse(spark, output).save_by("day", FACT_TABLE, facts).drop("down", "day")
    )


def settle_refetched_samples(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write deduplicated readings to `settled_readings` and report how duplicates inflate totals."""
    deduplicated_df = refetches.settled_readings(
        read_table(spark, data_dir, "sample_pages")
    )
    warehouse = Warehouse(spark, output)
    saved_df = warehouse.save_by(
        "month_start", "settled_readings", deduplicated_df, arranged=True
    )
    return refetches.measure_duplicate_inflation(saved_df)


def scan_cursor_pages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Report whether pagination completed for each sample history, saving pages to `visited_pages`."""
    chains = CursorChains(read_table(spark, data_dir, "sample_pages"))
    return chains.outcomes(
        Warehouse(spark, output).save("visited_pages", chains.visited())
    )


def device_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's sample-weighted monthly availability."""
    return kpis.availability(*read_samples(spark, data_dir))


def customer_scorecard(
    spark: SparkSession, data_dir: str, *, target: float = 99.0
) -> DataFrame:
    """Report each customer's monthly availability, devices below target and prior-month availability."""
    devices = read_table(spark, data_dir, "devices")
    return kpis.build_customer_scorecard(
        device_availability(spark, data_dir), devices, target
    )


def ping_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's monthly mean latency and packet loss."""
    return kpis.ping_averages(*read_samples(spark, data_dir))


def bandwidth_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each port's monthly traffic and utilisation."""
    group_keys = ["instance_id", "month_start", "device_id"]
    return kpis.compute_bandwidth(*read_samples(spark, data_dir), group_keys)


def port_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's ports and flag whether it falls back to 32-bit counters."""
    devices = read_table(spark, data_dir, "devices")
    return inventory.count_ports(devices, read_sources(spark, data_dir))


def alert_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = FIRST_DAY,
    last_month: date = RUN_AT.date(),
) -> DataFrame:
    """Count alerts per device, month and severity, including months with no alerts."""
    devices, alerts_df = read_tables(spark, data_dir, "devices", "alerts")
    months = month_range(first_month, last_month)
    counts = alerts.alert_count(alerts_df, months)
    return report.join_device_kpis(devices.select("device_id"), months, counts).fillna(
        0
    )


def approx_noisy_devices(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Estimate which devices account for a large share of all alert deliveries (heavy hitters)."""
    return alerts.find_noisy_devices(
        read_table(spark, data_dir, "alerts"), share, error=share / 20
    )


def status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's up and down samples in time order, flagging status changes."""
    return outages.build_status_timeline(read_status(spark, data_dir))


def outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's outage intervals per report month."""
    return outages.build_outage_intervals(read_status(spark, data_dir))


def open_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that are still down at their latest sample, with the outage start time."""
    return outages.find_open_outages(read_status(spark, data_dir))


def outage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each device's monthly outages as a human-readable list."""
    return outages.build_outage_log(read_status(spark, data_dir))


def outage_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each device's monthly outages as numbered, human-readable rows."""
    return outages.build_outage_log_lines(read_status(spark, data_dir))


def time_weighted_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted monthly availability, which is not biased by uneven polling."""
    return outages.compute_time_weighted_availability(read_status(spark, data_dir))


def device_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's outage count, mean time to repair and mean time between outages."""
    return outages.compute_device_reliability(read_status(spark, data_dir))


def flapping_devices(
    spark: SparkSession, data_dir: str, *, min_changes: int = 4
) -> DataFrame:
    """Find devices whose status changes repeatedly within a day."""
    return outages.find_flapping_devices(
        read_status(spark, data_dir), min_changes=min_changes
    )


def concurrent_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent device outages per customer and day."""
    devices = read_table(spark, data_dir, "devices")
    return outages.compute_peak_concurrent_outages(
        read_status(spark, data_dir), devices
    )


def outage_alert_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each outage to alerts raised around the same time, to find outages with no alert."""
    alerts_df = read_table(spark, data_dir, "alerts")
    return outages.match_alerts_to_outages(read_status(spark, data_dir), alerts_df)


def outage_incident_grouping(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Group outages into incidents with a likely root cause, saving members to `incident_members`."""
    devices, alerts_df, records = read_tables(
        spark, data_dir, "devices", "alerts", "task_records"
    )
    members = incidents.incident_members(
        read_status(spark, data_dir),
        devices,
        alerts_df,
        get_device_tasks(records, devices),
    )
    return incidents.summarize_incidents(
        Warehouse(spark, output).save("incident_members", members)
    )


def sample_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which an instance delivered no samples."""
    return gaps.find_sample_gaps(read_table(spark, data_dir, "sample_pages"))


def daily_latency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up latency by customer and day (Sydney time), with subtotals."""
    devices = read_table(spark, data_dir, "devices")
    return latency.roll_up_daily_latency(*read_samples(spark, data_dir), devices)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles per customer and month."""
    devices = read_table(spark, data_dir, "devices")
    return latency.compute_latency_percentiles(*read_samples(spark, data_dir), devices)


def latency_anomalies(
    spark: SparkSession, data_dir: str, *, factor: float = 2.0
) -> DataFrame:
    """Find latency readings far above their probe's recent baseline."""
    return latency.find_latency_anomalies(*read_samples(spark, data_dir), factor)


def device_profile_clusters(
    spark: SparkSession, data_dir: str, *, output: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster devices by link quality, so that each can be compared with its peers."""
    link_quality = profiles.compute_link_quality(*read_samples(spark, data_dir))
    return profiles.cluster_devices(link_quality, Warehouse(spark, output), clusters)


def busiest_ports(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Return each customer's busiest ports per month, ranked by 95th-percentile utilisation."""
    devices = read_table(spark, data_dir, "devices")
    return capacity.busiest_ports(*read_samples(spark, data_dir), devices, top)


def port_utilization_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = RUN_AT,
    days_ahead: int = 30,
) -> DataFrame:
    """Forecast each port's utilisation from its trend, to identify links that will reach capacity."""
    return capacity.forecast_utilization(
        *read_samples(spark, data_dir), run_at.date(), days_ahead
    )


def device_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices added, retired or renamed since the service's latest listing."""
    pages, devices = read_tables(spark, data_dir, "api_pages", "devices")
    return listings.find_listing_changes(
        listings.get_latest_device_listings(pages), devices
    )


def monitoring_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned references in the monitoring hierarchy that exclude data from reports."""
    names = ("devices", "datasources", "instances", "sample_pages", "alerts")
    return inventory.find_orphaned_references(
        dict(zip(names, read_tables(spark, data_dir, *names)))
    )

"""Individual steps of the network jobs, each run over the full input."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsloom.functions import times
from opsloom.functions.numbers import floor_div
from opsloom.network import alerts, inventory, kpis, outages, report, samples
from opsloom.operators.projection import project
from opsloom.plans import FIRST_DAY, RUN_AT
from opsloom.plans.network.inputs import (
    CUSTOMER,
    read_monitoring,
    read_samples,
    read_sources,
    read_status,
)
from opsloom.sources.landing import read_table

_SAMPLE = ("page_id", "position")
_DEVICE_MONTH = ("device_id", "month_start")


def filter_by_properties(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_code: str = CUSTOMER.code,
    groups: Sequence[str] = CUSTOMER.groups,
) -> DataFrame:
    """Return the devices in scope for a customer's report."""
    devices = read_table(spark, data_dir, "devices")
    report_devices = inventory.filter_by_properties(devices, customer_code, groups)
    return report_devices.select("device_id", "name", "display_name")


def resolve_instances(
    spark: SparkSession,
    data_dir: str,
    *,
    source_names: Sequence[str] = report.REPORTED_SOURCES,
) -> DataFrame:
    """Return each device's instances of the data sources used in reports."""
    return inventory.resolve_instances(read_sources(spark, data_dir), *source_names)


def prefer_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each device's port instances, preferring 64-bit counters and falling back to 32-bit."""
    return inventory.select_port_instances(read_sources(spark, data_dir))


def explode_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the sample pages into one row per sample, with its raw cells."""
    exploded_df = samples.explode_samples(read_table(spark, data_dir, "sample_pages"))
    return exploded_df.select(*_SAMPLE, "instance_id", "time_ms", "datapoints", "cells")


def epoch_millis_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's time as epoch milliseconds and as a UTC timestamp."""
    sample_at = times.millis_to_time(F.col("time_ms"))
    return project(
        explode_samples(spark, data_dir), *_SAMPLE, "time_ms", sample_at=sample_at
    )


def metric_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each sample's metrics as strings, using the datapoint names from its own page."""
    raw_metrics = {
        measure: samples.metric_by_name(name)
        for measure, name in samples.METRICS.items()
    }
    return project(explode_samples(spark, data_dir), *_SAMPLE, **raw_metrics)


def mask_metric_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sample's readings as numbers, mapping `No Data` and `Infinity` to null."""
    readings = {measure: samples.parse_metric(measure) for measure in samples.METRICS}
    return project(explode_samples(spark, data_dir), *_SAMPLE, **readings)


def filter_report_month(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Filter samples to the report month for `run_at`."""
    pages = read_table(spark, data_dir, "sample_pages")
    month_samples = samples.get_samples_between(
        pages, *times.report_month_bounds(run_at)
    )
    return month_samples.select(*_SAMPLE, "instance_id", "time_ms")


def report_month_bounds(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return the report month bounds and each instance's first and last sample time, in epoch seconds."""
    start, end = times.report_month_bounds(run_at)
    return (
        filter_report_month(spark, data_dir, run_at=run_at)
        .groupBy("instance_id")
        .agg(
            F.lit(start).alias("month_start"),
            F.lit(times.epoch_millis(start) // 1000).cast("long").alias("start_epoch"),
            F.lit(times.epoch_millis(end) // 1000).cast("long").alias("end_epoch"),
            floor_div(F.min("time_ms"), 1000).alias("first_sample_epoch"),
            floor_div(F.max("time_ms"), 1000).alias("last_sample_epoch"),
        )
    )


def classify_status(
    spark: SparkSession, data_dir: str, *, threshold: float = samples.DOWN_AFTER_SECONDS
) -> DataFrame:
    """Classify each status sample as up or down."""
    return samples.classify_status(*read_samples(spark, data_dir), threshold).drop(
        "slice_ms"
    )


def order_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status sample's position in its device's sequence, across all pages."""
    return outages.order_samples(read_status(spark, data_dir)).drop("slice_ms")


def format_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outage's full duration across month boundaries, in seconds and as formatted text."""
    outages_df = outages.find_outages(read_status(spark, data_dir))
    duration = times.format_duration(F.col("seconds"))
    return project(
        outages_df, "device_id", "down_at", "up_at", "seconds", duration=duration
    )


def availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's availability per UTC day, to drill down into low monthly availability."""
    return kpis.availability(*read_samples(spark, data_dir), period="day")


def bandwidth_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's total monthly traffic across all its ports."""
    usage = kpis.compute_bandwidth(*read_samples(spark, data_dir), _DEVICE_MONTH)
    return usage.select(*_DEVICE_MONTH, "transmit_mb", "receive_mb")


def bandwidth_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's monthly utilisation, pooled over the samples of all its ports."""
    usage = kpis.compute_bandwidth(*read_samples(spark, data_dir), _DEVICE_MONTH)
    return usage.select(*_DEVICE_MONTH, "transmit_utilization", "receive_utilization")


def alert_count(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Count alerts per device in the report month, including retired devices."""
    month, _ = times.report_month_bounds(run_at)
    counts = alerts.alert_count(read_table(spark, data_dir, "alerts"), [month])
    return counts.select("device_id", "alerts")


def join_device_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = FIRST_DAY,
    last_month: date = RUN_AT.date(),
) -> DataFrame:
    """Compute each device's monthly KPIs, leaving nulls where there is no data."""
    months = times.month_range(first_month, last_month)
    return report.compute_raw_kpis(read_monitoring(spark, data_dir), months).drop(
        "customer_code"
    )


def kpi_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each device's monthly KPIs to double for reporting, filling missing values with 0."""
    return report.kpi_to_double(join_device_kpis(spark, data_dir))


def report_id(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return each device's report row key. Devices with the same name share a key."""
    month, _ = times.report_month_bounds(run_at)
    key = report.report_id(month, F.col("name"))
    return project(read_table(spark, data_dir, "devices"), "device_id", report_id=key)

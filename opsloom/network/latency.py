"""Latency analysis: daily rollups, percentiles and spike detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from opsloom.functions.times import SYDNEY, local_day, millis_to_month, millis_to_time
from opsloom.network.inventory import PING, resolve_instances, with_customer
from opsloom.network.samples import (
    explode_samples,
    filter_pages_by_metrics,
    parse_metric,
    sample_timeline,
    extract_sample_values,
    with_slice_width,
)
from opsloom.operators.joins import SizeAwareJoinSide

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_ROLLUP_LEVELS = ["customer_day", "customer", "day", "total"]


def _extract_latency_readings(pages: DataFrame, probes: DataFrame) -> DataFrame:
    return extract_sample_values(
        filter_pages_by_metrics(pages, "latency"),
        SizeAwareJoinSide(probes.drop("source_name"), "instance_id"),
        "latency",
        lambda cells: parse_metric("latency", cells),
    ).filter(F.col("latency").isNotNull())


def roll_up_daily_latency(
    pages: DataFrame, sources: DataFrame, devices: DataFrame, time_zone: str = SYDNEY
) -> DataFrame:
    """Aggregate latency by customer and local day, with subtotals and a total marked by `level`."""
    keys = ["customer_code", "day"]
    day = local_day(millis_to_time(F.col("time_ms")), time_zone).alias("day")
    per_probe = (
        explode_samples(filter_pages_by_metrics(pages, "latency"))
        .withColumn("ms", parse_metric("latency"))
        .groupBy("instance_id", day)
        .agg(
            F.count("ms").alias("n"), F.sum("ms").alias("sum"), F.max("ms").alias("max")
        )
        .filter(F.col("n") > 0)
    )
    return (
        per_probe.join(
            with_customer(resolve_instances(sources, PING), devices), "instance_id"
        )
        .cube(*keys)
        .agg(
            F.get(F.lit(_ROLLUP_LEVELS), F.grouping_id().cast("int")).alias("level"),
            F.sum("n").alias("readings"),
            F.count_distinct("device_id").alias("devices"),
            (F.sum("sum") / F.sum("n")).alias("mean_latency"),
            F.max("max").alias("max_latency"),
        )
        .select("level", *keys, "readings", "devices", "mean_latency", "max_latency")
    )


def compute_latency_percentiles(
    pages: DataFrame, sources: DataFrame, devices: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate latency percentiles per customer and month; rank error is at most n / `accuracy`."""
    probes = with_customer(resolve_instances(sources, PING), devices)
    aggregated = (
        _extract_latency_readings(pages, probes)
        .groupBy(
            "customer_code", millis_to_month(F.col("time_ms")).alias("month_start")
        )
        .agg(
            F.count("*").alias("readings"),
            F.percentile_approx("latency", list(PERCENTILES.values()), accuracy).alias(
                "estimates"
            ),
        )
    )
    estimates = {
        name: F.col("estimates")[index] for index, name in enumerate(PERCENTILES)
    }
    return aggregated.withColumns(estimates).drop("estimates")


def find_latency_anomalies(
    pages: DataFrame,
    sources: DataFrame,
    factor: float = 2.0,
    lookback: int = 20,
    min_history: int = 10,
) -> DataFrame:
    """Find readings above `factor` times the median of the probe's previous `lookback` readings.

    Uses the lower median. Readings with fewer than `min_history` prior readings are skipped.
    """

    def rolling_median(window: WindowSpec) -> Column:
        recent = F.array(
            *[
                F.lag("latency", offset).over(window)
                for offset in range(1, lookback + 1)
            ]
        )
        count = F.least(F.row_number().over(window) - 1, F.lit(lookback))
        sorted_desc = F.sort_array(recent, asc=False)
        return F.when(count >= min_history, F.get(sorted_desc, (count / 2).cast("int")))

    probes = with_slice_width(resolve_instances(sources, PING), pages, "instance_id")
    readings = _extract_latency_readings(pages, probes)
    return (
        sample_timeline("instance_id")
        .scan(readings, behind={"baseline": rolling_median}, reach=lookback)
        .filter(F.col("latency") > F.col("baseline") * factor)
        .withColumn("sample_at", millis_to_time(F.col("time_ms")))
        .select(
            "page_id",
            "position",
            "device_id",
            "instance_id",
            "sample_at",
            "latency",
            "baseline",
        )
    )

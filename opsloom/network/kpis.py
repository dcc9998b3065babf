"""Availability, ping and bandwidth KPIs per device and period.

Samples are pre-aggregated map-side per instance and period, and only the totals are joined to the
inventory. Pages are therefore never shuffled, regardless of inventory size or device skew. If the
selected instances are few enough to broadcast, other pages are filtered out before the explode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsloom.functions.numbers import percent
from opsloom.functions.times import millis_to_day, millis_to_month
from opsloom.network.inventory import (
    HOST_STATUS,
    PING,
    select_port_instances,
    resolve_instances,
    with_customer,
)
from opsloom.network.samples import explode_samples, is_down, parse_metric
from opsloom.operators.joins import SizeAwareJoinSide
from opsloom.operators.projection import alias_columns, project

BYTES_PER_MB = 1_048_576
PING_MEASURES = ("latency", "packet_loss")
PORT_MEASURES = ("out_octets", "in_octets", "out_utilization", "in_utilization")

_PERIODS = {"day": millis_to_day, "month_start": millis_to_month}


def aggregate_instance_totals(
    samples: DataFrame, measures: Sequence[str] = (), period: str = "month_start"
) -> DataFrame:
    """Pre-aggregate samples per instance and UTC `period` (`day` or `month_start`).

    Returns `samples`, `down_samples`, and each measure's `<measure>_sum` and `<measure>_count`.
    """
    values = project(
        samples,
        "instance_id",
        **{period: _PERIODS[period](F.col("time_ms"))},
        down=is_down(F.col("cells")),
        **{measure: parse_metric(measure) for measure in measures},
    )
    return aggregate_measures(values, measures, period)


def aggregate_measures(
    values: DataFrame, measures: Sequence[str], period: str
) -> DataFrame:
    """Like `aggregate_instance_totals`, but with `period`, `down` and `measures` precomputed."""
    return values.groupBy("instance_id", period).agg(
        F.count("*").alias("samples"),
        F.count_if("down").alias("down_samples"),
        *[F.sum(measure).alias(f"{measure}_sum") for measure in measures],
        *[F.count(measure).alias(f"{measure}_count") for measure in measures],
    )


def _aggregate_pages(
    pages: DataFrame,
    instances: DataFrame,
    measures: Sequence[str],
    period: str = "month_start",
) -> DataFrame:
    instance_lookup = SizeAwareJoinSide(instances, "instance_id")
    samples = explode_samples(instance_lookup.thin_out(pages))
    return instance_lookup.join_to(aggregate_instance_totals(samples, measures, period))


def _conditional_sum(name: str, condition: Column | None) -> Column:
    return F.sum(name if condition is None else F.when(condition, F.col(name)))


def pooled_mean(measure: str, condition: Column | None = None) -> Column:
    """Compute the mean of all readings from instance totals, rather than a mean of means."""
    return F.try_divide(
        _conditional_sum(f"{measure}_sum", condition),
        _conditional_sum(f"{measure}_count", condition),
    )


def percent_up(condition: Column | None = None) -> Column:
    """Compute the percentage of up samples from totals; null if there are no samples."""
    return 100 - percent(
        _conditional_sum("down_samples", condition),
        _conditional_sum("samples", condition),
    )


def bandwidth_totals(condition: Column | None = None) -> dict[str, Column]:
    """Sum traffic in megabytes. Readings are added directly; they are not cumulative counters."""
    return {
        "transmit_mb": _conditional_sum("out_octets_sum", condition) / BYTES_PER_MB,
        "receive_mb": _conditional_sum("in_octets_sum", condition) / BYTES_PER_MB,
    }


def bandwidth_utilization(condition: Column | None = None) -> dict[str, Column]:
    """Compute mean utilisation in percent, pooled over all samples."""
    return {
        "transmit_utilization": pooled_mean("out_utilization", condition),
        "receive_utilization": pooled_mean("in_utilization", condition),
    }


def availability(
    pages: DataFrame, sources: DataFrame, period: str = "month_start"
) -> DataFrame:
    """Compute total and down status sample counts and percent uptime per device and period."""
    totals = _aggregate_pages(
        pages, resolve_instances(sources, HOST_STATUS), (), period
    )
    return aggregate_availability(totals, ["device_id", period])


def aggregate_availability(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `samples` and `down_samples` per key, and derive `availability` from the sums."""
    return totals.groupBy(*keys).agg(
        F.sum("samples").alias("samples"),
        F.sum("down_samples").alias("down_samples"),
        percent_up().alias("availability"),
    )


def ping_averages(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """Average latency and packet loss per device and month, each over its own non-null readings."""
    return (
        _aggregate_pages(pages, resolve_instances(sources, PING), PING_MEASURES)
        .groupBy("device_id", "month_start")
        .agg(
            F.sum("samples").alias("samples"),
            F.sum("latency_count").alias("latency_readings"),
            pooled_mean("latency").alias("average_latency"),
            F.sum("packet_loss_count").alias("loss_readings"),
            pooled_mean("packet_loss").alias("average_packet_loss"),
        )
    )


def compute_bandwidth(
    pages: DataFrame, sources: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute port traffic and utilisation by any of `instance_id`, `device_id`, `month_start`."""
    return (
        _aggregate_pages(pages, select_port_instances(sources), PORT_MEASURES)
        .groupBy(*keys)
        .agg(*alias_columns(bandwidth_totals() | bandwidth_utilization()))
    )


def build_customer_scorecard(
    monthly: DataFrame, devices: DataFrame, target: float = 99.0
) -> DataFrame:
    """Roll up monthly device `availability` by customer and add the previous month's value."""
    up_samples = F.col("samples") - F.col("down_samples")
    window = Window.partitionBy("customer_code").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return (
        with_customer(monthly, devices)
        .groupBy("customer_code", "month_start")
        .agg(
            F.count("*").alias("devices"),
            percent_up().alias("availability"),
            F.count_if(up_samples * 100 < F.col("samples") * target).alias(
                "devices_below_target"
            ),
            F.min_by(
                "device_id", F.struct(up_samples / F.col("samples"), "device_id")
            ).alias("worst_device_id"),
        )
        .withColumn(
            "previous_availability",
            F.when(is_consecutive, F.lag("availability").over(window)),
        )
    )

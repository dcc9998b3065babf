"""Alert count aggregations. An alert may be delivered several times, always as identical rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsloom.functions.times import shift_month, time_literal

SEVERITIES = ("critical", "error", "warn")


def filter_alerts_between(alerts: DataFrame, start: date, end: date) -> DataFrame:
    """Return deliveries of alerts raised between `start` (inclusive) and `end` (exclusive)."""
    return alerts.filter(
        (F.col("ts") >= time_literal(start)) & (F.col("ts") < time_literal(end))
    )


def has_severity(severity: str) -> Column:
    """Check whether an alert's lowercased severity equals `severity`."""
    return F.lower("severity").eqNullSafe(severity)


def alert_count(alerts: DataFrame, months: Sequence[date]) -> DataFrame:
    """Count distinct alerts, in total and by severity, for each device and month with alerts."""
    alerts_in_range = filter_alerts_between(
        alerts, min(months), shift_month(max(months), 1)
    )
    return (
        alerts_in_range.select("alert_id", "device_id", "ts", "severity")
        .distinct()
        .groupBy(
            "device_id", F.trunc(F.col("ts").cast("date"), "month").alias("month_start")
        )
        .agg(
            F.count("*").alias("alerts"),
            *[
                F.count_if(has_severity(severity)).alias(f"{severity}_alerts")
                for severity in SEVERITIES
            ],
        )
        .withColumn(
            "other_alerts",
            F.col("alerts")
            - sum(F.col(f"{severity}_alerts") for severity in SEVERITIES),
        )
    )


def find_noisy_devices(
    alerts: DataFrame, min_share: float = 0.01, error: float = 0.0005
) -> DataFrame:
    """Find devices with roughly `min_share` or more of all alert deliveries (heavy hitters).

    Counts come from a fixed-size frequency sketch and are accurate to within `error` times the
    total. Every device at or above `min_share` is returned, and none more than `2 * error` below it.
    """
    if not 0 < error < min_share / 2:
        raise ValueError("The error must be positive and less than half the share.")
    # The sketch's error is at most 3.5 / (items tracked) of the total.
    max_items_tracked = math.ceil(3.5 / error)
    top_k = math.ceil(1 / (min_share - 2 * error))
    return (
        alerts.agg(
            F.expr(
                f"approx_top_k(device_id, {top_k}, {max(max_items_tracked, top_k)})"
            ).alias("top"),
            F.count("*").alias("total_deliveries"),
        )
        .select(F.inline("top").alias("device_id", "deliveries"), "total_deliveries")
        .filter(F.col("deliveries") >= F.col("total_deliveries") * (min_share - error))
    )

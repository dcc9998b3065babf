"""Capacity planning: port utilisation rankings and forecasts."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsloom.functions.times import millis_to_month
from opsloom.network.inventory import select_port_instances, with_customer
from opsloom.network.kpis import aggregate_instance_totals
from opsloom.network.samples import (
    explode_samples,
    filter_pages_by_metrics,
    parse_metric,
)
from opsloom.operators.projection import project
from opsloom.operators.ranks import exact_quantiles


def busiest_ports(
    pages: DataFrame, sources: DataFrame, devices: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` ports per customer and month, ranked by exact 95th percentile load.

    A sample's load is the greater of its inbound and outbound utilisation.
    """
    loads = project(
        explode_samples(
            filter_pages_by_metrics(pages, "in_utilization", "out_utilization")
        ),
        "instance_id",
        month_start=millis_to_month(F.col("time_ms")),
        load=F.greatest(
            parse_metric("in_utilization"), parse_metric("out_utilization")
        ),
    )
    percentiles = exact_quantiles(
        loads,
        ["instance_id", "month_start"],
        "load",
        {"p95_utilization": Fraction(95, 100)},
    )
    # Spark applies the top-N limit within each partition before shuffling for this window.
    rank_window = Window.partitionBy("customer_code", "month_start").orderBy(
        F.desc("p95_utilization"), "instance_id"
    )
    return (
        percentiles.join(
            with_customer(select_port_instances(sources), devices), "instance_id"
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select(
            "customer_code",
            "month_start",
            "rank",
            "instance_id",
            "device_id",
            F.col("n").alias("readings"),
            "p95_utilization",
        )
    )


def forecast_utilization(
    pages: DataFrame,
    sources: DataFrame,
    today: date,
    days_ahead: int = 30,
    min_days: int = 14,
) -> DataFrame:
    """Forecast each port's daily mean inbound utilisation using least-squares linear regression.

    Ports with fewer than `min_days` days of data are excluded. `fitted_now` is the fitted value for
    `today`, and `forecast` is the predicted value `days_ahead` days later.
    """
    samples = explode_samples(filter_pages_by_metrics(pages, "in_utilization"))
    daily_mean = F.try_divide("in_utilization_sum", "in_utilization_count")
    days_from_today = F.date_diff("day", F.lit(today))
    trends = (
        aggregate_instance_totals(samples, ["in_utilization"], period="day")
        .groupBy("instance_id")
        .agg(
            F.count(daily_mean).alias("days"),
            F.regr_intercept(daily_mean, days_from_today).alias("fitted_now"),
            F.regr_slope(daily_mean, days_from_today).alias("slope"),
        )
        .filter(F.col("days") >= min_days)
    )
    return project(
        trends.join(select_port_instances(sources), "instance_id"),
        "instance_id",
        "device_id",
        "days",
        "fitted_now",
        forecast=F.col("fitted_now") + F.col("slope") * days_ahead,
    )

"""Outage detection and other metrics that depend on the order of a device's status samples.

Functions take `status`, the result of `samples.classify_status`. An outage is a run of consecutive
down samples, lasting from its first sample to the next up sample. If no up sample follows, the
outage is open and ends at its own last sample.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsloom.functions import times
from opsloom.functions.numbers import floor_div, percent
from opsloom.network.inventory import with_customer
from opsloom.network.samples import SAMPLE_ORDER, sample_slice_index, sample_timeline
from opsloom.operators.intervals import count_points_within, compute_peak_overlap
from opsloom.operators.projection import project
from opsloom.operators.timeline import running_sum


def order_samples(status: DataFrame) -> DataFrame:
    """Add a 1-based `seq` per device, and the previous sample's status as `was_down`."""
    return sample_timeline("device_id").scan(
        status,
        behind={"was_down": lambda window: F.lag("down").over(window)},
        running={"seq": running_sum(F.lit(1))},
        long_slices=True,
    )


def build_status_timeline(status: DataFrame) -> DataFrame:
    """Number each device's samples, label them `Up` or `Down`, and flag status changes."""
    return project(
        order_samples(status),
        "device_id",
        "seq",
        sample_at=times.millis_to_time(F.col("time_ms")),
        status=F.when(F.col("down"), "Down").otherwise("Up"),
        changed=F.coalesce(F.col("down") != F.col("was_down"), F.lit(False)),
    )


def build_status_periods(
    status: DataFrame, *, monthly: bool = False, numbered: bool = False
) -> DataFrame:
    """Return each device's alternating up and down periods, per UTC month if `monthly`."""
    keys = ["device_id"]
    if monthly:
        keys.append("month_start")
        status = status.withColumn(
            "month_start", times.millis_to_month(F.col("time_ms"))
        )
    return sample_timeline(*keys).periods(status, ["down"], numbered=numbered)


def _outage_columns() -> dict[str, Column]:
    return {
        "down_at": times.millis_to_time(F.col("time_ms")),
        "up_at": times.millis_to_time(F.col("ends_at")),
        "is_open": F.col("next_at").isNull(),
        "seconds": floor_div(F.col("ends_at") - F.col("time_ms"), 1000),
    }


def find_outages(
    status: DataFrame, *, monthly: bool = False, numbered: bool = False
) -> DataFrame:
    """Return each outage's first sample with `down_at`, `up_at`, `is_open` and whole `seconds`.

    If `numbered`, add a 1-based `outage_no` per device.
    """
    periods = build_status_periods(status, monthly=monthly, numbered=numbered)
    outages = periods.filter("down").withColumns(_outage_columns())
    if numbered:
        outages = outages.withColumn("outage_no", floor_div(F.col("period_no") + 1, 2))
    return outages.drop(
        "slice_ms", "down", "previous", "next_at", "ends_at", "period_no"
    )


def build_outage_intervals(status: DataFrame) -> DataFrame:
    """Return numbered outages per device and report month, with a formatted duration."""
    return find_outages(status, monthly=True, numbered=True).select(
        "device_id",
        "month_start",
        "outage_no",
        "down_at",
        "up_at",
        "is_open",
        "seconds",
        times.format_duration(F.col("seconds")).alias("duration"),
    )


def _format_log_entry() -> Column:
    timestamps = [
        times.format_month_first(F.col(name)) for name in ("down_at", "up_at")
    ]
    duration = times.format_duration(F.col("seconds"))
    return F.format_string("%s - %s %s", *timestamps, duration).alias("entry")


def build_outage_log_lines(status: DataFrame) -> DataFrame:
    """Return the entries of `build_outage_log` as numbered rows.

    This avoids collecting a device's whole log in a single task.
    """
    outages = find_outages(status, monthly=True, numbered=True)
    line_no = F.col("outage_no").alias("line_no")
    return outages.select("device_id", "month_start", line_no, _format_log_entry())


def build_outage_log(status: DataFrame) -> DataFrame:
    """Return a time-ordered list of outage log entries for each device and month with samples.

    Each list is collected in a single task, so entries are formatted before the aggregation.
    """
    # Outages never overlap, so sorting by start and end gives sample order.
    outage = F.when(F.col("down"), F.struct("down_at", "up_at", _format_log_entry()))
    return (
        build_status_periods(status, monthly=True)
        .withColumns(_outage_columns())
        .withColumn("outage", outage)
        .groupBy("device_id", "month_start")
        .agg(
            F.count("outage").alias("outages"),
            F.sort_array(F.collect_list("outage"))["entry"].alias("entries"),
        )
    )


def find_open_outages(status: DataFrame) -> DataFrame:
    """Return the ongoing outage of each device whose latest sample is down.

    Each time slice of a device is reduced to the down samples after its last up sample. These
    partial aggregates are then combined, starting from the device's last slice with an up sample.
    """
    time_ms, is_up = F.col("time_ms"), ~F.col("down")
    latest_first = Window.partitionBy("device_id", "slice").orderBy(
        *map(F.desc, SAMPLE_ORDER)
    )
    slice_stats = (
        status.withColumn("slice", sample_slice_index())
        .withColumn("unrecovered", ~F.bool_or(is_up).over(latest_first))
        .groupBy("device_id", "slice")
        .agg(
            F.count_if("unrecovered").alias("down_samples"),
            F.min(F.when(F.col("unrecovered"), time_ms)).alias("down_ms"),
            F.max(time_ms).alias("last_ms"),
            F.max(F.when(is_up, time_ms)).alias("up_ms"),
        )
    )
    trailing_runs = (
        slice_stats.withColumn(
            "up_ms", F.max("up_ms").over(Window.partitionBy("device_id"))
        )
        .filter(F.col("up_ms").isNull() | (F.col("last_ms") >= F.col("up_ms")))
        .groupBy("device_id", "up_ms")
        .agg(
            F.sum("down_samples").alias("down_samples"),
            F.min("down_ms").alias("down_ms"),
            F.max("last_ms").alias("last_ms"),
        )
    )
    return project(
        trailing_runs.filter(F.col("down_samples") > 0),
        "device_id",
        down_at=times.millis_to_time(F.col("down_ms")),
        last_sample_at=times.millis_to_time(F.col("last_ms")),
        down_samples=F.col("down_samples"),
        seconds=floor_div(F.col("last_ms") - F.col("down_ms"), 1000),
        last_up_at=times.millis_to_time(F.col("up_ms")),
    )


def compute_time_weighted_availability(status: DataFrame) -> DataFrame:
    """Compute uptime and downtime in milliseconds, and availability, per device and month.

    Each sample's status is carried forward until the next sample.
    """
    start = F.col("time_ms")
    end = F.col("ends_at")
    month = F.col("month_start")
    months = F.sequence(
        times.millis_to_month(start),
        times.millis_to_month(end - 1),
        F.expr("INTERVAL 1 MONTH"),
    )
    month_start = times.day_to_millis(month)
    month_end = times.day_to_millis(F.add_months(month, 1))
    overlap_ms = F.least(end, month_end) - F.greatest(start, month_start)
    return (
        build_status_periods(status)
        .filter(end > start)
        .withColumn("month_start", F.explode(months))
        .groupBy("device_id", "month_start")
        .agg(
            F.sum(F.when(F.col("down"), 0).otherwise(overlap_ms)).alias("up_ms"),
            F.sum(F.when(F.col("down"), overlap_ms).otherwise(0)).alias("down_ms"),
        )
        .withColumn(
            "availability", percent(F.col("up_ms"), F.col("up_ms") + F.col("down_ms"))
        )
    )


def compute_device_reliability(status: DataFrame) -> DataFrame:
    """Compute each device's outage count, MTTR, longest outage and mean time between outages."""
    is_down = F.col("down")
    seconds = (F.col("ends_at") - F.col("time_ms")) / 1000
    has_ended = F.col("next_at").isNotNull()
    has_previous = F.col("previous").isNotNull()
    is_between_outages = ~is_down & has_ended & has_previous
    return (
        build_status_periods(status)
        .groupBy("device_id")
        .agg(
            F.count_if(is_down).alias("outages"),
            F.avg(F.when(is_down & has_ended, seconds)).alias("mean_repair_seconds"),
            F.max(F.when(is_down, seconds)).alias("longest_seconds"),
            F.avg(F.when(is_between_outages, seconds)).alias("mean_between_seconds"),
        )
    )


def find_flapping_devices(
    status: DataFrame, window: timedelta = timedelta(hours=24), min_changes: int = 4
) -> DataFrame:
    """Return devices with at least `min_changes` status changes in any sliding `window`."""
    changes = build_status_periods(status).filter(F.col("previous").isNotNull())
    intervals = changes.withColumn(
        "until_ms", F.col("time_ms") + times.duration_to_millis(window)
    )
    peaks = compute_peak_overlap(intervals, ["device_id"], "time_ms", "until_ms")
    return project(
        peaks.filter(F.col("peak") >= min_changes),
        "device_id",
        changes=F.col("intervals"),
        peak_changes=F.col("peak"),
        peak_at=times.millis_to_time(F.col("peak_ms")),
    )


def compute_peak_concurrent_outages(status: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute peak concurrent outages per customer and UTC day, and when the peak first occurs."""
    start = F.col("time_ms")
    end = F.col("ends_at")
    day_start = times.day_to_millis(F.col("day"))
    outages = with_customer(
        build_status_periods(status).filter(F.col("down") & (end > start)), devices
    )
    days = F.sequence(times.millis_to_day(start), times.millis_to_day(end - 1))
    daily_intervals = project(
        outages.withColumn("day", F.explode(days)),
        "customer_code",
        "day",
        from_ms=F.greatest(start, day_start),
        until_ms=F.least(end, day_start + times.DAY_MS),
    )
    return project(
        compute_peak_overlap(
            daily_intervals, ["customer_code", "day"], "from_ms", "until_ms"
        ),
        "customer_code",
        "day",
        peak_devices=F.col("peak"),
        peak_at=times.millis_to_time(F.col("peak_ms")),
    )


def match_alerts_to_outages(
    status: DataFrame, alerts: DataFrame, lead_time: timedelta = timedelta(hours=6)
) -> DataFrame:
    """For each outage, count the device's alerts from `lead_time` before its start to its end."""
    outages = find_outages(status, numbered=True)
    return count_points_within(
        outages.select("device_id", "outage_no", "down_at", "up_at"),
        alerts.select("alert_id", "device_id", "ts").distinct(),
        ["device_id"],
        F.col("down_at") - F.lit(lead_time),
        F.col("up_at"),
        "ts",
    ).withColumnsRenamed({"points": "alerts", "first_point_at": "first_alert_at"})

"""Interval and point-in-time operators that use sweep-line algorithms instead of range joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsloom.functions.numbers import floor_div
from opsloom.functions.times import HOUR_MS, time_bucket, time_to_micros
from opsloom.operators.timeline import Timeline, running_max, running_min, running_sum


def compute_peak_overlap(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Compute the maximum number of overlapping half-open intervals per key.

    `start` and `end` are epoch milliseconds. Returns the keys, `intervals` (interval count), `peak`
    and `peak_ms`, the earliest time the peak is reached. Each hour is swept independently and
    aggregated, so a key's final window partition holds one row per hour.
    """
    endpoints = F.array(
        F.struct(F.col(start).alias("instant"), F.lit(1).alias("step")),
        F.struct(F.col(end).alias("instant"), F.lit(-1).alias("step")),
    )
    deltas = (
        intervals.select(*keys, F.inline(endpoints))
        .groupBy(*keys, "instant")
        .agg(
            F.sum("step").alias("step"),
            F.count_if(F.col("step") > 0).alias("intervals"),
        )
        .withColumn("hour", floor_div(F.col("instant"), HOUR_MS))
    )
    hour_window = Window.partitionBy(*keys, "hour").orderBy("instant")
    hourly_peaks = (
        deltas.withColumn("level", F.sum("step").over(hour_window))
        .groupBy(*keys, "hour")
        .agg(F.sum("step").alias("step"), *_count_and_peak_aggs())
    )
    opening_level = F.sum("step").over(
        Window.partitionBy(*keys).orderBy("hour")
    ) - F.col("step")
    return (
        hourly_peaks.withColumn("level", F.col("level") + opening_level)
        .groupBy(*keys)
        .agg(*_count_and_peak_aggs())
        .withColumnsRenamed({"level": "peak", "instant": "peak_ms"})
    )


def _count_and_peak_aggs() -> list[Column]:
    return [
        F.sum("intervals").alias("intervals"),
        F.max("level").alias("level"),
        F.max_by("instant", F.struct("level", -F.col("instant"))).alias("instant"),
    ]


def count_points_within(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    time_col: str,
) -> DataFrame:
    """Add the count and earliest timestamp of the points within each interval, matched by key.

    Both bounds are inclusive, and the rows of `intervals` must be distinct. The added columns are
    `points` and `first_point_at`. The sweep runs in reverse time order: the count is the running
    point count at the interval's start minus the running count at its end.
    """
    end_kind, point_kind, start_kind = -1, 0, 1
    bounds = F.array(
        F.struct(end.alias("_at"), F.lit(end_kind).alias("_kind")),
        F.struct(start.alias("_at"), F.lit(start_kind).alias("_kind")),
    )
    point_counts = points.groupBy(*keys, F.col(time_col).alias("_at")).agg(
        F.count("*").alias("_points")
    )
    events = (
        intervals.select(*keys, F.struct("*").alias("_interval"), F.inline(bounds))
        .unionByName(
            point_counts.withColumn("_kind", F.lit(point_kind)),
            allowMissingColumns=True,
        )
        .withColumn("_back", -time_to_micros(F.col("_at")))
    )
    kind = F.col("_kind")
    scanned = Timeline(keys, ["_back", "_kind", "_interval"]).scan(
        events,
        running={
            "_seen": running_sum(F.col("_points")),
            "_next": running_min(F.when(kind == point_kind, F.col("_at"))),
        },
    )
    return (
        scanned.filter(kind != point_kind)
        .groupBy("_interval")
        .agg(
            F.sum(kind * F.col("_seen")).alias("points"), F.min("_next").alias("_next")
        )
        .select(
            "_interval.*",
            "points",
            F.when(F.col("points") > 0, F.col("_next")).alias("first_point_at"),
        )
    )


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
) -> DataFrame:
    """Add `latest`, a struct of the key's latest event at or before each row's time, or null.

    Ties on event time are broken by the greatest values in the remaining event columns.
    Timestamps must not be null.
    """
    payload_cols = [name for name in events.columns if name not in (*keys, event_time)]
    deduped_events = events.groupBy(*keys, F.col(event_time).alias("_at")).agg(
        F.max(F.struct(event_time, *payload_cols)).alias("_event")
    )
    # Events have a null `_row`, so they sort before input rows with the same timestamp.
    merged = rows.select(
        *keys, F.col(row_time).alias("_at"), F.struct("*").alias("_row")
    )
    merged = merged.unionByName(deduped_events, allowMissingColumns=True)
    timeline = Timeline(keys, ["_at", "_row"])
    scanned = timeline.scan(merged, running={"latest": running_max(F.col("_event"))})
    return scanned.filter(F.col("_row").isNotNull()).select("_row.*", "latest")


def merge_close_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: timedelta,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `max_gap` apart, summing `sum_cols`.

    Spans that start in the same `max_gap`-wide time bucket always merge, so they are
    pre-aggregated. A key's window partition then holds at most one row per bucket.
    """
    aggs = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *[F.sum(name).alias(name) for name in sum_cols],
    ]
    buckets = spans.groupBy(
        *keys, time_bucket(F.col(start), max_gap).alias("_cell")
    ).agg(*aggs)
    key_window = Window.partitionBy(*keys).orderBy("_cell")
    prev_max_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("_apart", F.col(start) > prev_max_end + F.lit(max_gap))
        .withColumn("_group", F.count_if("_apart").over(key_window))
        .groupBy(*keys, "_group")
        .agg(*aggs)
        .drop("_group")
    )

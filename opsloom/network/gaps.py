"""Detect gaps in the data that sample-weighted metrics would hide."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsloom.functions.times import millis_to_time
from opsloom.network.samples import sample_timeline, slice_width
from opsloom.operators.joins import lookup
from opsloom.operators.projection import project
from opsloom.session import stage, stage_with_metrics

# Slice widths are shared per hash bucket, so the lookup table stays small for any instance count.
_WIDTH_BUCKETS = 2**14


def find_sample_gaps(pages: DataFrame, factor: int = 3) -> DataFrame:
    """Find sampling intervals longer than `factor` times the instance's median interval."""
    bucket = F.pmod(F.hash("instance_id"), F.lit(_WIDTH_BUCKETS)).alias("bucket")
    page_counts = pages.groupBy("instance_id").count()
    widths = page_counts.groupBy(bucket).agg(
        slice_width(F.max("count")).alias("slice_ms")
    )
    distinct_pages = pages.select("instance_id", "times").distinct().select("*", bucket)
    timestamps = (
        lookup(distinct_pages, F.broadcast(widths), ["bucket"])
        .select("instance_id", "slice_ms", F.explode("times").alias("time_ms"))
        .filter(F.col("time_ms").isNotNull())
    )
    lag_columns = {"before_ms": lambda window: F.lag("time_ms").over(window)}
    intervals = stage(
        sample_timeline("instance_id", order=("time_ms",))
        .scan(timestamps, behind=lag_columns, long_slices=True)
        .filter(F.col("before_ms") < F.col("time_ms"))
        .select(
            "instance_id",
            "time_ms",
            (F.col("time_ms") - F.col("before_ms")).alias("gap_ms"),
        )
    )
    gap_lengths, stats = stage_with_metrics(
        _compute_median_intervals(intervals).filter(
            F.col("gap_ms") > F.col("usual_ms") * factor
        ),
        shortest=F.min("gap_ms"),
    )
    # Filter before the join: an interval below the shortest gap cannot match for any instance.
    long_intervals = intervals.filter(F.col("gap_ms") >= F.lit(stats["shortest"]))
    return project(
        lookup(long_intervals, gap_lengths, ["instance_id", "gap_ms"], "inner"),
        "instance_id",
        gap_start=millis_to_time(F.col("time_ms") - F.col("gap_ms")),
        gap_end=millis_to_time(F.col("time_ms")),
        gap_ms=F.col("gap_ms"),
        usual_ms=F.col("usual_ms"),
    )


def _compute_median_intervals(intervals: DataFrame) -> DataFrame:
    """Return each instance's distinct `gap_ms` values with its lower median interval `usual_ms`.

    An instance's intervals sum to its time span, so a year has at most 251,000 distinct lengths in
    milliseconds. This bounds the window partition size regardless of the number of samples.
    """
    window = Window.partitionBy("instance_id")
    in_upper_half = F.sum("count").over(window.orderBy("gap_ms")) * 2 >= F.sum(
        "count"
    ).over(window)
    return project(
        intervals.groupBy("instance_id", "gap_ms")
        .count()
        .withColumn("in_upper_half", in_upper_half),
        "instance_id",
        "gap_ms",
        usual_ms=F.min(F.when(F.col("in_upper_half"), F.col("gap_ms"))).over(window),
    )

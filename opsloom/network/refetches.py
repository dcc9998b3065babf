"""Deduplication of refetched or overlapping pages to one reading per instance, metric and time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsloom.functions.numbers import to_number
from opsloom.functions.times import DAY_MS, millis_to_month, millis_to_time
from opsloom.network.samples import explode_samples, metric_by_name
from opsloom.operators.joins import SizeAwareJoinSide
from opsloom.operators.projection import project
from opsloom.session import stage_with_metrics

READINGS_PER_TASK = 1_000_000
_SLICES_PER_TASK = 8
_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}


def settled_readings(pages: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the last delivered `value` (even if null) and its `page_id`.

    Each row also has the delivery count (`delivered`), the sum of the delivered values
    (`delivered_total`), and whether the last value differs from any earlier one (`corrected`).

    Readings are shuffled once as page chunks, then exploded in tasks small enough to deduplicate
    them in memory. Range partitioning by month lets tasks write their rows without another shuffle.
    """
    sliced_pages, num_partitions = _with_slice_width(pages)
    chunks = (
        _pieces(sliced_pages)
        # Cells use far less shuffle buffer space as JSON strings than as nested arrays.
        .withColumn("cells", F.to_json("cells"))
        .repartitionByRange(num_partitions, "month_start", "instance_id", "slice")
        .withColumn(
            "cells",
            F.from_json("cells", "array<array<string>>", _UNLIMITED_STRING_OPTIONS),
        )
        .withColumn("metrics", F.array_distinct(F.array_compact("datapoints")))
    )
    value = F.col("value")
    delivery_count = F.count("*")
    # The last value differs from an earlier one if and only if the values are not all equal.
    values_differ = (F.min(value) < F.max(value)) | F.count(value).between(
        1, delivery_count - 1
    )
    readings = (
        explode_samples(chunks)
        .withColumn("position", F.col("start") + F.col("position"))
        .withColumn("metric", F.explode("metrics"))
        .withColumn("value", to_number(metric_by_name(F.col("metric"))))
        .groupBy("instance_id", "month_start", "slice", "metric", "time_ms")
        .agg(
            F.max(F.struct("page_id", "position", value)).alias("last"),
            delivery_count.alias("delivered"),
            F.sum(value).alias("delivered_total"),
            values_differ.eqNullSafe(True).alias("corrected"),
        )
    )
    return project(
        readings,
        *("instance_id", "metric", "last.value", "last.page_id"),
        *("delivered", "delivered_total", "corrected"),
        sample_at=millis_to_time(F.col("time_ms")),
        month_start=F.col("month_start"),
    )


def _with_slice_width(pages: DataFrame) -> tuple[DataFrame, int]:
    """Return the pages with `slice_ms` added, and the number of partitions their readings need.

    The width is null (one slice per month) unless an instance would take up too much of a task.
    """
    reading_count = F.col("readings")
    readings_per_page = F.array_size("times").cast("long") * F.array_size("datapoints")
    instance_sizes, metrics = stage_with_metrics(
        pages.groupBy("instance_id").agg(
            F.sum(readings_per_page).alias("readings"),
            (F.max(F.array_max("times")) - F.min(F.array_min("times")) + 1).alias(
                "span"
            ),
        ),
        readings=F.sum(reading_count),
    )
    num_slices = F.ceil(reading_count * _SLICES_PER_TASK / READINGS_PER_TASK)
    width = F.ceil(F.least("span", F.lit(31 * DAY_MS)) / num_slices)
    hot_instances = project(
        instance_sizes.filter(num_slices > 1), "instance_id", slice_ms=width
    )
    min_partitions = math.ceil((metrics["readings"] or 0) / READINGS_PER_TASK)
    num_partitions = max(
        min_partitions, pages.sparkSession.sparkContext.defaultParallelism
    )
    return (
        SizeAwareJoinSide(hot_instances, "instance_id").join_to(pages, "left"),
        num_partitions,
    )


def _pieces(pages: DataFrame) -> DataFrame:
    """Split pages into chunks of consecutive samples with the same `month_start` and `slice`.

    `start` is the chunk's offset within its page.
    """

    def get_slice_key(time_ms: Column) -> Column:
        index = F.coalesce(F.call_function("div", time_ms, F.col("slice_ms")), F.lit(0))
        return F.struct(
            millis_to_month(time_ms).alias("month_start"), index.alias("slice")
        )

    def is_boundary(position: Column) -> Column:
        return ~F.get("slices", position).eqNullSafe(F.get("slices", position - 1))

    def build_chunk(start: Column, index: Column) -> Column:
        length = F.get("edges", index + 1) - start
        arrays = [
            F.slice(name, start + 1, length).alias(name) for name in ("times", "cells")
        ]
        return F.struct(start.alias("start"), *arrays)

    first_key = get_slice_key(F.array_min("times"))
    last_key = get_slice_key(F.array_max("times"))
    page_bounds = F.lit(0), F.array_size("times")
    boundaries = F.when(F.isnull("slices"), F.array(*page_bounds))
    return (
        pages.withColumn(
            "slices", F.when(first_key != last_key, F.transform("times", get_slice_key))
        )
        .withColumn(
            "edges",
            boundaries.otherwise(F.filter(F.sequence(*page_bounds), is_boundary)),
        )
        .select(
            *pages.drop("times", "cells").columns,
            F.inline(F.transform("edges", build_chunk)),
        )
        .filter(F.array_max("times").isNotNull())
        .withColumns({name: last_key[name] for name in ("month_start", "slice")})
    )


def measure_duplicate_inflation(deduplicated: DataFrame) -> DataFrame:
    """Compute counts and totals before and after deduplication, per instance, metric and month."""
    return deduplicated.groupBy("instance_id", "metric", "month_start").agg(
        F.sum("delivered").alias("delivered"),
        F.count("*").alias("kept"),
        F.count_if("corrected").alias("corrected"),
        F.sum("delivered_total").alias("delivered_total"),
        F.sum("value").alias("kept_total"),
    )

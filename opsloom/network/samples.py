"""Functions to explode time-series pages into samples and parse their cell values."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsloom.functions.numbers import to_number
from opsloom.functions.times import DAY_MS, epoch_millis, millis_to_day, millis_to_time
from opsloom.network.inventory import HOST_STATUS, is_source, resolve_instances
from opsloom.operators.joins import SizeAwareJoinSide, lookup
from opsloom.operators.projection import project
from opsloom.operators.timeline import Timeline

# Maps each measure name to the monitoring service's name for it in `datapoints`.
METRICS = {
    "latency": "average",
    "packet_loss": "PingLossPercent",
    "in_octets": "InOctets",
    "out_octets": "OutOctets",
    "in_utilization": "InUtilizationPercent",
    "out_utilization": "OutUtilizationPercent",
}
# A device is considered down after at least this many seconds without contact.
DOWN_AFTER_SECONDS = 360

SAMPLE_ORDER = ("time_ms", "page_id", "position")

# A device or instance with up to this many pages has its samples sorted a month at a time.
_UNSLICED_PAGE_LIMIT = 64
_MAX_SLICE_MS = 32 * DAY_MS


def explode_samples(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per non-null timestamp, with `position`, `time_ms` and `cells`."""
    # Zip before exploding so that no sample row carries its page's entire cells array.
    zipped = F.arrays_zip("times", F.coalesce("cells", F.array()).alias("cells"))
    return (
        pages.select("*", F.posexplode(zipped).alias("position", "sample"))
        .withColumns({"time_ms": F.col("sample.times"), "cells": F.col("sample.cells")})
        .filter(F.col("time_ms").isNotNull())
        .drop("times", "sample")
    )


def get_samples_between(pages: DataFrame, start: date, end: date) -> DataFrame:
    """Return samples in [`start`, `end`), without exploding pages outside that range."""
    start_ms = epoch_millis(start)
    end_ms = epoch_millis(end)
    overlapping = pages.filter(
        (F.array_max("times") >= start_ms) & (F.array_min("times") < end_ms)
    )
    return explode_samples(overlapping).filter(
        F.col("time_ms").between(start_ms, end_ms - 1)
    )


def filter_pages_by_metrics(pages: DataFrame, *measures: str) -> DataFrame:
    """Keep pages whose `datapoints` include any of `measures`; others have no readings for them."""
    return pages.filter(
        F.arrays_overlap("datapoints", F.lit([METRICS[name] for name in measures]))
    )


def metric_by_name(name: str | Column, cells: Column | str = "cells") -> Column:
    """Return the cell at the first position of `name` in `datapoints`, or null if absent."""
    return F.get(cells, (F.array_position("datapoints", name) - 1).cast("int"))


def parse_metric(measure: str, cells: Column | str = "cells") -> Column:
    """Parse one of `METRICS` as a number.

    A `No Data` or `Infinity` cell becomes null without affecting the other cells.
    """
    return to_number(metric_by_name(METRICS[measure], cells))


def idle_seconds_cell(cells: Column) -> Column:
    """Return the cell of a status sample that holds the seconds since last contact."""
    return F.get(cells, 1)


def is_down(cells: Column, threshold: float = DOWN_AFTER_SECONDS) -> Column:
    """Return whether the idle time is present and either non-numeric or at least `threshold`."""
    idle = idle_seconds_cell(cells)
    return idle.isNotNull() & F.coalesce(to_number(idle) >= threshold, F.lit(True))


def extract_sample_values(
    pages: DataFrame,
    instances: SizeAwareJoinSide,
    output_col: str,
    value_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return the samples of `instances` with `value_fn(cells)` as `output_col`.

    Rows also include the instance columns and `SAMPLE_ORDER`. If `instances` is too large to
    broadcast, each sample's cells are reduced to that value before the shuffle.
    """

    def prune_cells(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "cells", F.transform("cells", lambda cells: value_fn(cells))
        )

    samples = explode_samples(
        instances.join_to(pages.drop("device_id"), shrink=prune_cells)
    )
    return samples.select(
        *instances.rows.columns, *SAMPLE_ORDER, F.col("cells").alias(output_col)
    )


def slice_width(page_count: Column) -> Column:
    """Return the time slice width in milliseconds for a key with `page_count` pages.

    The number of slices and the rows per slice both grow with the square root of the page count,
    so both stay small relative to a hot key's total size.
    """
    return F.ceil(_MAX_SLICE_MS / F.ceil(F.sqrt(page_count / _UNSLICED_PAGE_LIMIT)))


def with_slice_width(instances: DataFrame, pages: DataFrame, key: str) -> DataFrame:
    """Add `slice_ms` to each instance from the page count of its `key` (instance or device ID).

    Instances whose key has no pages are dropped.
    """
    page_counts = instances.join(pages.groupBy("instance_id").count(), "instance_id")
    if key != "instance_id":
        totals = page_counts.groupBy(key).agg(F.sum("count").alias("count"))
        page_counts = lookup(instances, totals, [key], "inner")
    return page_counts.withColumn("slice_ms", slice_width(F.col("count"))).drop("count")


def sample_slice_index() -> Column:
    """Return the index of a sample's time slice, given its key's `slice_ms`."""
    return F.expr("time_ms div slice_ms")


def sample_timeline(*keys: str, order: tuple[str, ...] = SAMPLE_ORDER) -> Timeline:
    """Build a `Timeline` that orders samples by time within each key."""
    return Timeline(keys, order, sample_slice_index())


def get_status_samples(
    pages: DataFrame, probes: SizeAwareJoinSide, threshold: float = DOWN_AFTER_SECONDS
) -> DataFrame:
    """Return the status samples of `probes` with a `down` flag. Samples without cells are up."""
    status = extract_sample_values(
        pages, probes, "down", lambda cells: is_down(cells, threshold)
    )
    return status.fillna({"down": False}).drop("instance_id")


def classify_status(
    pages: DataFrame, sources: DataFrame, threshold: float = DOWN_AFTER_SECONDS
) -> DataFrame:
    """Return every status sample with `device_id`, `slice_ms`, `SAMPLE_ORDER` and a `down` flag."""
    probes = resolve_instances(sources, HOST_STATUS).drop("source_name")
    join_side = SizeAwareJoinSide(
        with_slice_width(probes, pages, "device_id"), "instance_id"
    )
    return get_status_samples(pages, join_side, threshold)


def metric_facts(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """Build a typed fact row per sample, even if its instance or data source is no longer known.

    Each row has the measures, the UTC `day`, and a `down` flag evaluated as for a status sample.
    """
    enriched = SizeAwareJoinSide(sources, "instance_id").join_to(
        pages.drop("device_id"), "left"
    )
    return project(
        explode_samples(enriched),
        "page_id",
        "position",
        "instance_id",
        "device_id",
        "source_name",
        sample_at=millis_to_time(F.col("time_ms")),
        idle_seconds=F.when(
            is_source(HOST_STATUS), to_number(idle_seconds_cell(F.col("cells")))
        ),
        **{measure: parse_metric(measure) for measure in METRICS},
        down=is_down(F.col("cells")),
        day=millis_to_day(F.col("time_ms")),
    )

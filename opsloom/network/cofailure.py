"""Detect groups of co-failing devices across customers without an all-pairs comparison.

Time is divided into buckets, and each device is represented by the set of time buckets (`cells`) in
which it went down. Devices are linked if their sets overlap far more than expected by chance.
Prefix filtering misses no links, because linked devices always share one of their rarest buckets.

Candidates are first compared with a pivot (the lowest device ID), which resolves a group that
always fails together in linear time. The remaining candidates are paired in tiles of bounded size.
Within each tile, a bitmap filter prunes pairs whose histories cannot overlap enough.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsloom.functions.times import time_to_micros
from opsloom.operators.graphs import connected_components
from opsloom.operators.joins import lookup
from opsloom.session import stage, stage_with_metrics

DEVICES_PER_BLOCK = 500
PAIRS_PER_TASK = 10_000_000
# A prime, so that outages at the same time of each day or week get different bits.
_BITMAP_BITS = 509
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(math.ceil(_BITMAP_BITS / 64))]
_BUCKET_KEY = ["grid", "key"]
# Minimum fraction of each device's outages that a linked pair must share.
_MIN_OVERLAP_RATIO = 0.25


def surprise(seen: Column, expected: Column) -> Column:
    """Return the negative log of the Chernoff bound on a Poisson count being at least `seen`."""
    return F.when(
        seen > expected, seen * F.log(seen / expected) - (seen - expected)
    ).otherwise(0)


def find_failure_groups(
    episodes: DataFrame,
    grains: Sequence[timedelta],
    min_faults: int,
    min_surprise: float,
    *,
    block_devices: int = DEVICES_PER_BLOCK,
) -> DataFrame:
    """Return each grouped `device_id` with its `group`, group size (`members`) and `grain`.

    Two devices co-fail if their `down_at` values share a time bucket at one of `grains`. A link
    requires at least `min_faults` co-failures and an overlap so unlikely that fewer than one in
    e ** `min_surprise` devices would have such a match by chance. A group's ID is its lowest device
    ID, and its grain, in microseconds, is the finest at which all members have a link.
    `block_devices` controls the tile size and does not affect the result.
    """
    widths = [grain // timedelta(microseconds=1) for grain in grains]
    # Each grain has a second grid, offset by half a bucket, to catch faults on bucket boundaries.
    grids = F.lit([[width, offset] for width in widths for offset in (0, width // 2)])
    grain = F.col("grid")[0]
    down_us = time_to_micros(F.col("down_at"))
    histories, stats = stage_with_metrics(
        episodes.withColumn("grid", F.explode(grids))
        .groupBy("device_id", "grid")
        .agg(
            F.sort_array(
                F.collect_set(F.floor((down_us + F.col("grid")[1]) / grain))
            ).alias("cells"),
            F.min(down_us).alias("first"),
            F.max(down_us).alias("last"),
        ),
        rows=F.count("*"),
        span=F.max("last") - F.min("first"),
    )

    def is_link(overlap: Column, size: Column, other_size: Column) -> Column:
        expected_overlap = (
            size.cast("double") * other_size / ((stats["span"] or 0) / grain + 1)
        )
        min_overlap = F.greatest(
            _MIN_OVERLAP_RATIO * F.greatest(size, other_size), F.lit(min_faults)
        )
        threshold = min_surprise + math.log1p(stats["rows"])
        return (overlap >= min_overlap) & (
            surprise(overlap, expected_overlap) >= threshold
        )

    prefixes = stage(_select_prefix_buckets(histories, is_link))
    grid_links = _links(prefixes, histories, is_link, block_devices)
    links = stage(grid_links.select("device_id", "other", grain.alias("grain")))
    endpoints = links.select(
        F.explode(F.array("device_id", "other")).alias("device_id"), "grain"
    )
    members = (
        connected_components(links.drop("grain"))
        .toDF("device_id", "group")
        .join(
            endpoints.groupBy("device_id").agg(F.min("grain").alias("grain")),
            "device_id",
        )
    )
    groups = members.groupBy("group").agg(
        F.count("*").alias("members"), F.max("grain").alias("grain")
    )
    return lookup(members.drop("grain"), groups, ["group"], "inner")


def _links(
    prefixes: DataFrame,
    histories: DataFrame,
    is_link: Callable[..., Column],
    block_devices: int,
) -> DataFrame:
    """Find links between devices that share a `key`, omitting those implied by a common pivot."""
    other_histories = histories.selectExpr(
        "device_id AS other", "grid", "cells AS other_cells"
    )
    overlap = F.size(F.array_intersect("cells", "other_cells"))

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return (
            pairs.select("device_id", "other", "grid")
            .distinct()
            .join(histories, ["device_id", "grid"])
            .join(other_histories, ["other", "grid"])
            .filter(is_link(overlap, F.size("cells"), F.size("other_cells")))
            .select("device_id", "other", "grid")
        )

    pivots = stage(
        prefixes.groupBy(*_BUCKET_KEY).agg(F.min("device_id").alias("other"))
    )
    pivot_links = stage(
        verify_pairs(
            lookup(prefixes, pivots, _BUCKET_KEY, "inner").filter("device_id <> other")
        )
    )
    stars = pivot_links.groupBy("device_id", "grid").agg(F.min("other").alias("star"))
    devices = _encode_bitmaps(histories).join(stars, ["device_id", "grid"], "left")
    candidates = prefixes.join(devices.hint("merge"), ["device_id", "grid"])
    candidates = stage(candidates.withColumn("star", F.coalesce("star", "device_id")))
    return pivot_links.union(
        verify_pairs(_pairs_across_stars(candidates, is_link, block_devices))
    )


def _encode_bitmaps(histories: DataFrame) -> DataFrame:
    """Return each history's `size` and a hashed bitmap of its buckets in `_BITMAP_COLUMNS`."""

    def encode_word(word_index: int) -> Column:
        def set_bit(acc: Column, bucket: Column) -> Column:
            bit_index = F.pmod(bucket, _BITMAP_BITS).cast("int") - 64 * word_index
            mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
            return F.when(bit_index.between(0, 63), acc.bitwiseOR(mask)).otherwise(acc)

        return F.aggregate("cells", F.lit(0).cast("long"), set_bit)

    words = [
        encode_word(index).alias(name) for index, name in enumerate(_BITMAP_COLUMNS)
    ]
    return histories.select("device_id", "grid", F.size("cells").alias("size"), *words)


def _pairs_across_stars(
    holders: DataFrame, is_link: Callable[..., Column], block_devices: int
) -> DataFrame:
    """Generate candidate (`device_id`, `other`) pairs that share a key but differ in `star`.

    A star is a cluster of devices with the same pivot. Each key's pairs are partitioned into tiles.
    The largest star appears only on the column side, so its members are never paired together.
    """
    star_sizes = holders.groupBy(*_BUCKET_KEY, "star").agg(F.count("*").alias("size"))
    total = F.sum("size")
    outside_largest = F.sum("size") - F.max("size")
    layout = star_sizes.groupBy(*_BUCKET_KEY).agg(
        F.max(F.struct("size", "star"))["star"].alias("largest"),
        F.ceil(outside_largest / block_devices).alias("rows"),
        F.ceil(total / block_devices).alias("columns"),
        (outside_largest * total).alias("pairs"),
    )
    layout, stats = stage_with_metrics(
        layout.filter(F.col("rows") > 0), pairs=F.sum("pairs")
    )
    candidates = lookup(holders, layout, _BUCKET_KEY, "inner")
    tile_key = [*_BUCKET_KEY, "row", "column"]
    feature_columns = ["star", "size", *_BITMAP_COLUMNS]
    # Tiles are small in bytes but yield many pairs, so size tasks by pair count instead of by AQE.
    min_partitions = math.ceil((stats["pairs"] or 0) / PAIRS_PER_TASK)
    num_partitions = max(
        min_partitions, holders.sparkSession.sparkContext.defaultParallelism
    )

    def assign_tiles(devices: DataFrame, hash_axis: str, fanout_axis: str) -> DataFrame:
        return (
            devices.withColumn(
                hash_axis, F.pmod(F.xxhash64("device_id"), F.col(f"{hash_axis}s"))
            )
            .repartition(num_partitions, *_BUCKET_KEY, hash_axis)
            .withColumn(
                fanout_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"{fanout_axis}s") - 1)),
            )
            .select(*tile_key, "device_id", "largest", *feature_columns)
            .repartition(num_partitions, *tile_key)
        )

    left = assign_tiles(candidates.filter("star <> largest"), "row", "column").drop(
        "largest"
    )
    aliases = {"device_id": "other"} | {
        name: f"other_{name}" for name in feature_columns
    }
    right = assign_tiles(candidates, "column", "row").withColumnsRenamed(aliases)
    # Each differing bit implies a time bucket that appears in only one of the two histories.
    hamming_distance = sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(aliases[name])))
        for name in _BITMAP_COLUMNS
    )
    size = F.col("size")
    other_size = F.col("other_size")
    return (
        left.join(right.hint("merge"), tile_key)
        .filter("other_star = largest OR star < other_star")
        .filter(is_link((size + other_size - hamming_distance) / 2, size, other_size))
    )


def _select_prefix_buckets(
    histories: DataFrame, is_link: Callable[..., Column]
) -> DataFrame:
    """Select enough of each history's rarest buckets, as `key`, that linked devices share one.

    All devices rank their buckets in the same order, most frequent first. The rank (`place`) of
    the rarest bucket two devices share is an upper bound on their overlap. A bucket is dropped only
    if even a device with exactly that many buckets, all of them shared, would not be linked.
    """
    buckets = histories.select(
        "device_id",
        "grid",
        F.size("cells").alias("size"),
        F.explode("cells").alias("key"),
    )
    shared = (
        buckets.groupBy(*_BUCKET_KEY)
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("device_id", "grid").orderBy(
        F.desc("holders"), "key"
    )
    return (
        lookup(buckets, stage(shared), _BUCKET_KEY, "inner")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(is_link(F.col("place"), F.col("size"), F.col("place")))
        .select("device_id", *_BUCKET_KEY)
    )

"""Exact ranks and quantiles, computed without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsloom.functions.numbers import floor_div
from opsloom.operators.joins import lookup
from opsloom.session import stage, stage_with_metrics

# Values are first binned on a logarithmic scale, each bin about 6% wide. All finite doubles fit in
# about 23,000 bins, which bounds the histogram size for any group.
_BINS_PER_LOG_UNIT = 16
_REFINEMENT_BINS = 4096
MAX_SORTED_VALUES = 100_000


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return each key's non-null count `n` and the values at ascending ranks `ceil(q * n)`.

    Values must be finite and each `q` must be in (0, 1]. Null keys form their own groups. A
    histogram locates the bin containing each rank. That bin is subdivided until it has at most
    `MAX_SORTED_VALUES` distinct values, and only then sorted.
    """
    value_col = F.col(value)
    quantile_keys = [*keys, "n", "_quantile"]
    log_bin = (
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BINS_PER_LOG_UNIT
    ).cast("int")
    counts = (
        rows.groupBy(*keys, value)
        .agg(F.count(value_col).alias("_count"))
        .filter("_count > 0")
    )
    candidates = stage(counts).withColumn("_bin", log_bin)

    ranks = F.array(*[_rank(F.col("n"), quantile) for quantile in quantiles.values()])
    histogram = (
        _build_histogram(candidates, keys, value_col)
        .withColumn("n", F.sum("_size").over(Window.partitionBy(*keys)))
        .select("*", F.posexplode(ranks).alias("_quantile", "_rank"))
    )
    candidates, max_distinct = _filter_to_rank_bins(candidates, histogram, keys)
    while max_distinct > MAX_SORTED_VALUES:
        refined_bin = F.width_bucket(value_col, "_low", "_high", _REFINEMENT_BINS)
        candidates = candidates.withColumn("_bin", refined_bin).drop("_low", "_high")
        histogram = _build_histogram(candidates, [*quantile_keys, "_rank"], value_col)
        candidates, max_distinct = _filter_to_rank_bins(
            candidates.drop("_rank"), histogram, quantile_keys
        )

    quantile_aggs = [
        F.min(F.when(F.col("_quantile") == index, value_col)).alias(name)
        for index, name in enumerate(quantiles)
    ]
    return (
        candidates.withColumn("_seen", _running_total("_count", quantile_keys, value))
        .filter(F.col("_seen") >= F.col("_rank"))
        .groupBy(*keys, "n")
        .agg(*quantile_aggs)
    )


def _build_histogram(
    counts: DataFrame, group_keys: Sequence[str], value_col: Column
) -> DataFrame:
    return (
        counts.groupBy(*group_keys, "_bin")
        .agg(
            F.sum("_count").alias("_size"),
            F.count("*").alias("_values"),
            F.min(value_col).alias("_low"),
            F.max(value_col).alias("_high"),
        )
        .withColumn(
            "_below", _running_total("_size", group_keys, "_bin") - F.col("_size")
        )
    )


def _filter_to_rank_bins(
    counts: DataFrame, histogram: DataFrame, group_keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the value counts in bins containing a `_rank`, and those bins' largest distinct count.

    Returned ranks are relative to the start of their bin.
    """
    relative_ranks = histogram.withColumn("_rank", F.col("_rank") - F.col("_below"))
    bins, metrics = stage_with_metrics(
        relative_ranks.filter(F.col("_rank").between(1, F.col("_size"))),
        values=F.max("_values"),
    )
    bins = bins.drop("_size", "_values", "_below")
    return (
        lookup(counts, bins, [*group_keys, "_bin"], "inner", match_nulls=True),
        metrics["values"] or 0,
    )


def _running_total(amount: str, group_keys: Sequence[str], order: str) -> Column:
    return F.sum(amount).over(Window.partitionBy(*group_keys).orderBy(order))


def _rank(size: Column, quantile: Fraction) -> Column:
    return -floor_div(-size * quantile.numerator, quantile.denominator)


def with_global_row_index(
    rows: DataFrame, order: Sequence[Column], name: str
) -> DataFrame:
    """Add a 0-based global row index following `order`, which must be a total ordering.

    The table is range-partitioned and materialized to keep its partitions stable. Only one summary
    row per partition is collected to compute the partition offsets.
    """
    partitioned = stage(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in stats), initial=0)
    offsets = {
        part_id: start - first_id
        for (part_id, first_id, _), start in zip(stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(part_id, 0)}L" for part_id in range(max(offsets, default=0) + 1)
    )
    offset = F.get(F.expr(f"array({offsets_sql})"), F.col("_range"))
    return partitioned.withColumn(name, F.col("_id") + offset).drop("_range", "_id")

"""Skew-resistant window computations that avoid processing a whole key in one task.

A window partitioned only by device sorts all of a high-volume device's samples in a single task. A
`Timeline` instead splits each key into time slices and applies up to three windows:

1. Each slice is processed independently, which resolves all rows except those at its boundaries.
2. A key's few boundary rows are resolved in one partition. Interior rows stay partitioned by slice.
3. For running totals, the total carried over from earlier slices is propagated within each slice.

Each window partition holds at most one slice of a key, or a fixed number of rows per slice. The
plan has no self-join, so the input is computed once.

Each of these windows shuffles all rows. For long slices, `scan` can instead shuffle them once and
copy only the last row of each slice into the next slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from opsloom.functions.columns import named


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A cumulative aggregate per key, with a function that combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Build a cumulative sum that treats nulls as zero."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a cumulative maximum that ignores nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Build a cumulative minimum that ignores nulls."""
    return RunningAggregate(value, F.min, F.least)


@dataclass(frozen=True, eq=False)
class Timeline:
    """Partition keys, ordering and time slicing for window computations.

    `order` must start with a non-null time column and be unique within a key. `time_slice` is any
    non-null expression that is non-decreasing in that order. If it is omitted, slices are range
    partitions on key and order, which can split even rows with the same timestamp at the cost of a
    sampling pass and a shuffle. Results do not depend on the slicing.
    """

    keys: Sequence[str]
    order: Sequence[str]
    time_slice: Column | None = None

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add a `_slice` column identifying each row's slice."""
        if self.time_slice is not None:
            return rows.withColumn("_slice", self.time_slice)
        partitioned = rows.repartitionByRange(*self.keys, *self.order)
        return partitioned.withColumn("_slice", F.spark_partition_id())

    def scan(
        self,
        rows: DataFrame,
        *,
        behind: Mapping[str, Callable[[WindowSpec], Column]] | None = None,
        reach: int = 1,
        running: Mapping[str, RunningAggregate] | None = None,
        long_slices: bool = False,
    ) -> DataFrame:
        """Add lookback columns and running aggregates per key.

        Each entry of `behind` builds a window expression that looks at most `reach` rows back.
        Each entry of `running` aggregates from the key's first row through the current row.

        `long_slices` gives the same result with less shuffling if slices hold more than a few rows.
        It requires a `time_slice` and a `reach` of 1.
        """
        behind, running = behind or {}, running or {}
        if long_slices:
            if self.time_slice is None or reach != 1:
                raise ValueError("long_slices needs a time_slice and a reach of 1.")
            return self._scan_in_place(rows, behind, running)
        slice_window = self._inside_slice()
        boundary_window = self._across_edges()
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_window = boundary_window.rowsBetween(Window.unboundedPreceding, -1)
        near_start = F.col("_place") <= reach

        sliced = self.sliced(rows).withColumns(
            {
                "_place": F.row_number().over(slice_window),
                "_is_last": F.lead("_slice").over(slice_window).isNull(),
                "_near_end": F.lead("_slice", reach).over(slice_window).isNull(),
                **{
                    name: build_expr(slice_window)
                    for name, build_expr in behind.items()
                },
                **{
                    name: agg.aggregate(agg.value).over(running_window)
                    for name, agg in running.items()
                },
            }
        )
        lookback_cols = {
            name: F.when(near_start, build_expr(boundary_window)).otherwise(F.col(name))
            for name, build_expr in behind.items()
        }
        carryover_cols = {
            f"_carried_{name}": agg.aggregate(
                F.when(F.col("_is_last"), F.col(name))
            ).over(preceding_window)
            for name, agg in running.items()
        }
        totals = {
            name: agg.combine(
                self._shared_in_slice(
                    F.when(F.col("_place") == 1, F.col(f"_carried_{name}"))
                ),
                F.col(name),
            )
            for name, agg in running.items()
        }
        return (
            _with_window_partition(sliced, near_start | F.col("_near_end"))
            .withColumns({**lookback_cols, **carryover_cols})
            .withColumns(totals)
            .drop("_slice", "_place", "_is_last", "_near_end", "_lane", *carryover_cols)
        )

    def periods(
        self, rows: DataFrame, tracked_cols: Sequence[str], *, numbered: bool = False
    ) -> DataFrame:
        """Return the first row of each consecutive run of equal `tracked_cols` values (null-safe).

        Added columns: `previous`, a struct of the previous run's values (null for a key's first
        run); `next_at`, the start time of the next run (null for a key's last run); `ends_at`,
        which is `next_at` or else the time of the key's last row; and, if `numbered`, a 1-based
        `period_no`.
        """
        time_col = F.col(self.order[0])
        state = F.struct(*tracked_cols)
        slice_window = self._inside_slice()
        boundary_window = self._across_edges()
        unbounded_window = boundary_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_run_start = ~F.col("previous").eqNullSafe(state)

        sliced = (
            self.sliced(rows)
            .withColumns(
                {
                    "previous": F.lag(state).over(slice_window),
                    "ends_at": self._shared_in_slice(time_col),
                }
            )
            .filter(is_run_start)
            .withColumns(
                {
                    "_place": F.row_number().over(slice_window),
                    "next_at": F.lead(time_col).over(slice_window),
                }
            )
        )
        # A slice's first run may be a continuation of an earlier run. In that case the second run
        # marks where it ends, so both are treated as boundary rows.
        periods = (
            _with_window_partition(
                sliced, (F.col("_place") <= 2) | F.col("next_at").isNull()
            )
            .withColumns(
                {
                    "previous": F.coalesce(
                        "previous", F.lag(state).over(boundary_window)
                    ),
                    "ends_at": F.max("ends_at").over(unbounded_window),
                }
            )
            .filter(is_run_start)
            .withColumn(
                "next_at", F.coalesce("next_at", F.lead(time_col).over(boundary_window))
            )
            .withColumn("ends_at", F.coalesce("next_at", "ends_at"))
        )
        return (self._numbered(periods) if numbered else periods).drop(
            "_slice", "_place", "_lane"
        )

    def _scan_in_place(
        self,
        rows: DataFrame,
        behind: Mapping[str, Callable[[WindowSpec], Column]],
        running: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        """Scan each slice with the previous slice's last row, which carries the running totals."""
        slice_keys = [*self.keys, "_slice"]
        slice_window = self._inside_slice()
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        key_window = Window.partitionBy(*self.keys).orderBy("_slice")
        partial_aggs = {f"_amount_{name}": agg for name, agg in running.items()}
        non_key_cols = [name for name in rows.columns if name not in self.keys]
        # Without a struct, Spark can find the last row with a hash aggregate instead of a sort.
        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )

        partitioned = self.sliced(rows).repartition(*slice_keys)
        carryover_rows = (
            partitioned.groupBy(*slice_keys)
            .agg(
                *[F.max_by(named(name), sort_key).alias(name) for name in non_key_cols],
                *[
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in partial_aggs.items()
                ],
            )
            .withColumns(
                {
                    **{
                        name: agg.aggregate(name).over(key_window)
                        for name, agg in partial_aggs.items()
                    },
                    "_slice": F.lead("_slice").over(key_window),
                    "_is_copy": F.lit(True),
                }
            )
            .filter(F.col("_slice").isNotNull())
        )
        original_rows = partitioned.withColumns(
            {
                **{name: agg.value for name, agg in partial_aggs.items()},
                "_is_copy": F.lit(False),
            }
        )
        # Combine with null so that an all-null sum becomes zero.
        totals = {
            name: agg.combine(
                F.lit(None),
                agg.aggregate(F.col(f"_amount_{name}")).over(running_window),
            )
            for name, agg in running.items()
        }
        # A union of co-partitioned inputs keeps their partitioning, so the window needs no shuffle.
        return (
            original_rows.unionByName(carryover_rows.repartition(*slice_keys))
            .withColumns(
                {
                    **{
                        name: build_expr(slice_window)
                        for name, build_expr in behind.items()
                    },
                    **totals,
                }
            )
            .filter("NOT _is_copy")
            .drop("_slice", "_is_copy", *partial_aggs)
        )

    def _numbered(self, periods: DataFrame) -> DataFrame:
        boundary_window = self._across_edges()
        row_num = F.col("_place")
        same_slice = F.lag("_slice").over(boundary_window) == F.col("_slice")
        increment = F.when(
            same_slice, row_num - F.lag(row_num).over(boundary_window)
        ).otherwise(1)
        running_count = F.sum("_step").over(
            boundary_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            periods.withColumn("_step", increment)
            .withColumn(
                "_shift", F.when(F.col("_lane").isNull(), running_count - row_num)
            )
            .withColumn("period_no", self._shared_in_slice(F.col("_shift")) + row_num)
            .drop("_step", "_shift")
        )

    def _inside_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    def _across_edges(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_lane").orderBy("_slice", "_place")

    def _shared_in_slice(self, value: Column) -> Column:
        unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        return F.max(value).over(self._inside_slice().rowsBetween(*unbounded_frame))


def _with_window_partition(rows: DataFrame, is_boundary: Column) -> DataFrame:
    """Add the window partition column `_lane`: null for boundary rows, otherwise `_slice`."""
    return rows.withColumn("_lane", F.when(~is_boundary, F.col("_slice")))

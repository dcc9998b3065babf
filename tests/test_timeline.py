"""Compare bucketed windows with plain Python loops, for buckets from one row to a whole key."""

from __future__ import annotations

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from opsloom.operators.timeline import Timeline, running_max, running_sum
from tests.support import create_df, sort_rows, collect_sorted_rows, with_settings

BUCKET_WIDTHS = [1, 3, 17, 1000, None]


def generate_series() -> dict[int | None, list[tuple]]:
    rng = random.Random(1)
    state_pools = [["a"], ["a", "b"], ["a", "a", "a", "a", None], [None, "a", "b"]]
    amounts = [None, 1, 5, -2]
    return {
        key: sorted(
            (
                rng.randrange(-20, 40),
                tiebreaker,
                rng.choice(states),
                rng.choice(amounts),
            )
            for tiebreaker in range(rng.choice([1, 2, 10, 120]))
        )
        for key, states in zip([None, *range(39)], state_pools * 10)
    }


SERIES = generate_series()


@pytest.fixture(autouse=True)
def small_ranges_stay_apart(spark):
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def rows(spark):
    records = [(key, *row) for key, series in SERIES.items() for row in series]
    random.Random(2).shuffle(records)
    return create_df(
        spark, "key int, time int, tie int, state string, amount int", records
    )


def make_timeline(width: int | None) -> Timeline:
    return Timeline(["key"], ["time", "tie"], width and F.floor(F.col("time") / width))


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_scan_matches_per_key_reference_loop(rows, width):
    actual_df = make_timeline(width).scan(
        rows,
        behind={"third_last": lambda window: F.lag("tie", 3).over(window)},
        reach=3,
        running={
            "total": running_sum(F.col("amount")),
            "top": running_max(F.col("tie")),
        },
    )
    expected = []
    for key, series in SERIES.items():
        tiebreakers = [tiebreaker for _, tiebreaker, _, _ in series]
        totals = accumulate(amount or 0 for *_, amount in series)
        expected += [
            (key, *r)
            for r in zip(
                tiebreakers,
                [None] * 3 + tiebreakers,
                totals,
                accumulate(tiebreakers, max),
            )
        ]
    assert collect_sorted_rows(
        actual_df, "key", "tie", "third_last", "total", "top"
    ) == sort_rows(expected)


@pytest.mark.parametrize("width", [width for width in BUCKET_WIDTHS if width])
def test_scan_with_long_slices_matches_default_scan(rows, width):
    def run_scan(**options):
        return make_timeline(width).scan(
            rows,
            behind={
                "state_before": lambda window: F.lag("state", 1, "none").over(window)
            },
            running={
                "total": running_sum(F.col("amount")),
                "top": running_max(F.col("amount")),
            },
            **options,
        )

    actual_df = run_scan(long_slices=True)
    expected_df = run_scan()
    assert actual_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(("width", "reach"), [(None, 1), (17, 2)])
def test_long_slices_requires_time_bucket_and_single_row_lookback(rows, width, reach):
    with pytest.raises(ValueError, match="long_slices"):
        make_timeline(width).scan(rows, reach=reach, long_slices=True)


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_periods_match_consecutive_state_runs_per_key(rows, width):
    periods_df = make_timeline(width).periods(rows, ["state"], numbered=True)
    expected = []
    for key, series in SERIES.items():
        start_rows = [next(run) for _, run in groupby(series, key=lambda row: row[2])]
        for period_no, (_, tiebreaker, _, _) in enumerate(start_rows, start=1):
            previous = (
                {"state": start_rows[period_no - 2][2]} if period_no > 1 else None
            )
            next_at = start_rows[period_no][0] if period_no < len(start_rows) else None
            ends_at = series[-1][0] if next_at is None else next_at
            expected.append((key, period_no, tiebreaker, previous, next_at, ends_at))
    columns = ("key", "period_no", "tie", "previous", "next_at", "ends_at")
    assert collect_sorted_rows(periods_df, *columns) == sort_rows(expected)


def test_range_partitioning_splits_hot_key_with_identical_timestamps(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "0 AS time", "id AS tie"
    )
    bucket_counts_df = (
        make_timeline(None).sliced(skewed_df).groupBy("key", "_slice").count()
    )
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 10_000
    running_counts_df = make_timeline(None).scan(
        skewed_df, running={"seen": running_sum(F.lit(1))}
    )
    assert running_counts_df.filter("seen <> if(key = 0, tie / 3 + 1, 1)").isEmpty()

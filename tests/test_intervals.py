"""Test sweep-line interval operators and rank statistics against brute-force results."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from opsloom.operators import intervals, ranks
from tests.support import create_df, sort_rows, collect_sorted_rows, with_settings

STEP = timedelta(minutes=20)
SPANS_SCHEMA = "key int, id int, start timestamp_ntz, end timestamp_ntz"


def generate_spans(seed: int, count: int = 300) -> list[tuple]:
    rng = random.Random(seed)
    starts = [datetime(2024, 3, 10) + rng.randrange(60) * STEP for _ in range(count)]
    return [
        (
            rng.choice([0, rng.randrange(25)]),
            span_id,
            start,
            start + rng.randrange(4) * STEP,
        )
        for span_id, start in enumerate(starts)
    ]


def test_peak_overlap_returns_earliest_time_of_max_concurrency(spark):
    rng = random.Random(1)
    starts = [(rng.randrange(12), rng.randrange(50) * 10**6) for _ in range(300)]
    spans = [(key, start, start + rng.randint(1, 9) * 10**6) for key, start in starts]
    expected = []
    for key in range(12):
        key_spans = [span[1:] for span in spans if span[0] == key]
        concurrency = {
            ts: sum(start <= ts < end for start, end in key_spans)
            for ts, _ in sorted(key_spans)
        }
        expected.append(
            (
                key,
                len(key_spans),
                max(concurrency.values()),
                max(concurrency, key=concurrency.get),
            )
        )
    df = create_df(spark, "key int, start long, end long", spans)
    assert (
        collect_sorted_rows(intervals.compute_peak_overlap(df, ["key"], "start", "end"))
        == expected
    )


def test_points_are_counted_in_every_containing_interval(spark):
    spans = generate_spans(2)
    points = generate_spans(3)
    counts_df = intervals.count_points_within(
        create_df(spark, SPANS_SCHEMA, spans),
        create_df(spark, SPANS_SCHEMA, points),
        ["key"],
        F.col("start"),
        F.col("end"),
        "start",
    )
    expected = []
    for key, span_id, start, end in spans:
        matches = [
            ts
            for point_key, _, ts, _ in points
            if point_key == key and start <= ts <= end
        ]
        expected.append((span_id, len(matches), min(matches, default=None)))
    assert collect_sorted_rows(counts_df, "id", "points", "first_point_at") == expected


def test_as_of_join_matches_latest_event_at_or_before_each_row(spark):
    rows = generate_spans(4)
    events = generate_spans(5)
    joined_df = intervals.as_of_join(
        create_df(spark, SPANS_SCHEMA, rows),
        create_df(spark, SPANS_SCHEMA, events * 2),
        ["key"],
        "end",
        "start",
    )
    expected = []
    for key, row_id, _, as_of in rows:
        matches = [
            (ts, event_id)
            for event_key, event_id, ts, _ in events
            if event_key == key and ts <= as_of
        ]
        expected.append((row_id, max(matches)[1] if matches else None))
    assert collect_sorted_rows(joined_df, "id", "latest.id") == expected


def test_merges_spans_within_max_gap_inclusive(spark):
    spans, expected = generate_spans(6, count=120), []
    for key, span_id, start, end in sorted(spans, key=lambda span: (span[0], span[2])):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + 2 * STEP:
            _, prev_start, prev_end, id_sum = expected.pop()
            expected.append((key, prev_start, max(prev_end, end), id_sum + span_id))
        else:
            expected.append((key, start, end, span_id))
    merged_df = intervals.merge_close_spans(
        create_df(spark, SPANS_SCHEMA, spans), ["key"], "start", "end", 2 * STEP, ["id"]
    )
    assert collect_sorted_rows(merged_df) == expected


@pytest.mark.parametrize("most_sorted", [ranks.MAX_SORTED_VALUES, 1])
def test_exact_quantiles_match_per_group_sort(spark, monkeypatch, most_sorted):
    monkeypatch.setattr(ranks, "MAX_SORTED_VALUES", most_sorted)
    rng = random.Random(7)
    edge_cases = [None, 0.0, 5.0, 5.0, 5.0001, -3.0, 1e300, -1e300]
    groups = {
        key: [1.0] + [rng.choice([*edge_cases, rng.gauss(0, 50)]) for _ in range(size)]
        for key, size in zip([None, *range(14)], [0, 1, 19, 99, 400] * 3)
    }
    quantiles = {
        "least": Fraction(1, 1000),
        "median": Fraction(1, 2),
        "p95": Fraction(19, 20),
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        (99, None)
    ]
    expected = []
    for key, values in groups.items():
        non_null_values = sorted(value for value in values if value is not None)
        quantile_values = [
            non_null_values[math.ceil(q * len(non_null_values)) - 1]
            for q in quantiles.values()
        ]
        expected.append((key, len(non_null_values), *quantile_values))
    result_df = ranks.exact_quantiles(
        create_df(spark, "key int, v double", rows), ["key"], "v", quantiles
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_global_row_index_is_contiguous_across_partitions(spark):
    rng = random.Random(8)
    rows = [(rng.choice([None, 0, rng.randrange(99)]), row_id) for row_id in range(500)]
    sort_keys = [F.col("a"), F.col("b")]
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed_df = ranks.with_global_row_index(
            create_df(spark, "a int, b int", rows), sort_keys, "n"
        )
    assert len(indexed_df.inputFiles()) > 1
    assert collect_sorted_rows(indexed_df) == [
        (*row, index) for index, row in enumerate(sort_rows(rows))
    ]

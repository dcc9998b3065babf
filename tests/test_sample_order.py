"""Tests for reports that sort samples, covering edge-case pages and shuffle volume."""

from __future__ import annotations

from datetime import datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from opsloom.functions.times import DAY_MS
from opsloom.network import gaps, outages, samples
from opsloom.plans.network import queries
from opsloom.sources.landing import read_table
from tests.support import create_df, collect_sorted_rows, shuffled_rows, with_settings

PAGES_SCHEMA = "page_id bigint, instance_id bigint, times array<bigint>, cells array<array<string>>"
SOURCES_SCHEMA = "instance_id bigint, device_id bigint, source_name string"
UP, DOWN = ["0", "1"], ["0", "No Data"]


def days_to_millis(*days: int | None) -> list[int | None]:
    return [day and day * DAY_MS for day in days]


def at(day: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(days=day)


def test_status_carries_across_empty_months_duplicate_pages_and_nulls(spark):
    duplicate_page = (2, 1, days_to_millis(200, None, 2), [DOWN, UP, DOWN])
    pages = [
        (1, 1, days_to_millis(-40, 1), [UP, UP]),
        duplicate_page,
        duplicate_page,
        (3, 2, days_to_millis(200, 400), None),
        (4, 2, [], []),
        (5, 2, None, None),
        (6, 3, days_to_millis(1), [DOWN]),
        (7, None, days_to_millis(1), [DOWN]),
        (8, 4, days_to_millis(500), [DOWN]),
    ]
    sources = [
        (*ids, "hoststatus") for ids in [(1, 9), (2, 9), (3, None), (4, 10), (None, 9)]
    ]
    status_df = samples.classify_status(
        create_df(spark, PAGES_SCHEMA, pages), create_df(spark, SOURCES_SCHEMA, sources)
    )
    assert collect_sorted_rows(outages.build_status_timeline(status_df)) == [
        (9, 1, at(-40), "Up", False),
        (9, 2, at(1), "Up", False),
        (9, 3, at(2), "Down", True),
        (9, 4, at(2), "Down", False),
        (9, 5, at(200), "Down", False),
        (9, 6, at(200), "Down", False),
        (9, 7, at(200), "Up", True),
        (9, 8, at(400), "Up", False),
        (10, 1, at(500), "Down", False),
    ]


def test_status_timeline_shuffles_samples_once(spark, sample_tables):
    timeline_df = queries.status_timeline(spark, sample_tables)
    assert 1 <= shuffled_rows(timeline_df) / timeline_df.count() < 1.2


@pytest.mark.parametrize("share_a_width", [False, True])
def test_gaps_span_empty_months_and_ignore_duplicates_and_nulls(
    spark, monkeypatch, share_a_width
):
    if share_a_width:
        monkeypatch.setattr(gaps, "_WIDTH_BUCKETS", 1)
    pages = [
        *[(1, days_to_millis(3, 2, None, 1))] * 300,
        (1, days_to_millis(3, 4, 7, 11, 12, 200)),
        (1, []),
        (1, None),
        (2, days_to_millis(-90, -10, 0, 10, 20, 100)),
        (3, days_to_millis(5, 5)),
        (4, days_to_millis(0, 4, 8)),
        (None, days_to_millis(1, 2, 3, 50)),
    ]
    pages_df = create_df(spark, "instance_id bigint, times array<bigint>", pages)
    assert collect_sorted_rows(gaps.find_sample_gaps(pages_df)) == [
        (1, at(7), at(11), *days_to_millis(4, 1)),
        (1, at(12), at(200), *days_to_millis(188, 1)),
        (2, at(-90), at(-10), *days_to_millis(80, 10)),
        (2, at(20), at(100), *days_to_millis(80, 10)),
    ]


@pytest.mark.parametrize("pages", [[], [(1, 1, days_to_millis(1, 2, 3), None)]])
def test_no_gaps_for_empty_input_or_regular_intervals(spark, pages):
    assert (
        collect_sorted_rows(
            gaps.find_sample_gaps(create_df(spark, PAGES_SCHEMA, pages))
        )
        == []
    )


def test_gap_detection_shuffles_samples_once(spark, sample_tables):
    pages_df = read_table(spark, sample_tables, "sample_pages")
    original_parquet = DataFrameWriter.parquet
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with mock.patch.object(
            DataFrameWriter, "parquet", autospec=True
        ) as parquet_spy:
            parquet_spy.side_effect = original_parquet
            gaps_df = gaps.find_sample_gaps(pages_df)
        staged_dfs = [call.args[0]._df for call in parquet_spy.call_args_list]
        shuffled_row_count = sum(map(shuffled_rows, [*staged_dfs, gaps_df]))
    assert 1 <= shuffled_row_count / samples.explode_samples(pages_df).count() < 2

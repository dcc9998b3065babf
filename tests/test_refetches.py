"""Tests for deduplicating refetched readings, using synthetic pages."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from opsloom.functions.times import DAY_MS
from opsloom.network import refetches
from opsloom.plans.catalog import get_equivalent_sql
from opsloom.plans.network.queries import settle_refetched_samples
from opsloom.session import stage
from tests.support import (
    assert_matches_sql,
    sort_rows,
    append_landed_rows,
    collect_sorted_rows,
    watching_writes,
)


def test_readings_are_deduplicated_and_written_without_shuffle_after_explode(
    spark, tmp_path
):
    page = {
        "page_id": 1,
        "instance_id": 1,
        "datapoints": ["m"],
        "times": [1],
        "cells": [["5"]],
    }
    with watching_writes((plans := []).append):
        settle_refetched_samples(
            spark, append_landed_rows(tmp_path, "sample_pages", [page])
        )
    nodes_top_down = re.findall(r"\b(Exchange|Generate) \(", plans[-1])
    assert (
        nodes_top_down[:3] == ["Generate", "Generate", "Exchange"]
        and nodes_top_down.count("Exchange") == 1
    )


def test_keeps_last_delivered_reading_regardless_of_page_boundaries(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(refetches, "READINGS_PER_TASK", 200)
    rng, latest_by_key = random.Random(1), {}
    timestamps = [None, -1, *range(-40 * DAY_MS, 70 * DAY_MS, 5 * DAY_MS)]
    parsed_values = {
        "1": 1.0,
        " 2.5 ": 2.5,
        "-3e1": -30.0,
        'No "Data"': None,
        "": None,
        None: None,
    }

    def sample_or_none(values, size_limit):
        return (
            rng.choices(values, k=rng.randrange(size_limit))
            if rng.random() < 0.9
            else None
        )

    pages = [
        {
            "page_id": page_id,
            "instance_id": max(page_id - 180, 0),
            "datapoints": sample_or_none(["a", "b", "c", None], 5),
            "times": sample_or_none(timestamps, 20),
            "cells": sample_or_none(
                [sample_or_none([*parsed_values], 5) for _ in range(20)], 30
            ),
        }
        for page_id in range(200)
    ]
    for page in pages:
        metrics = page["datapoints"] or []
        rows = dict(enumerate(page["cells"] or []))
        for position, time_ms in enumerate(page["times"] or []):
            cells = dict(enumerate(rows.get(position) or []))
            for metric in filter(None, metrics if time_ms is not None else []):
                value = parsed_values[cells.get(metrics.index(metric))]
                latest_by_key[page["instance_id"], metric, time_ms] = (
                    page["page_id"],
                    value,
                )

    tables = append_landed_rows(tmp_path, "sample_pages", pages)
    totals_df = settle_refetched_samples(spark, tables, output=warehouse.location)
    assert_matches_sql(
        totals_df, tables, get_equivalent_sql("settle_refetched_samples")
    )
    epoch_ms = F.expr(
        "timestampdiff(MILLISECOND, TIMESTAMP_NTZ '1970-01-01', sample_at)"
    )
    stored_df = warehouse.table("settled_readings").read().withColumn("at", epoch_ms)
    expected = sort_rows(key + reading for key, reading in latest_by_key.items())
    assert (
        collect_sorted_rows(
            stored_df, "instance_id", "metric", "at", "page_id", "value"
        )
        == expected
    )


def test_one_month_of_skewed_instance_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(refetches, "READINGS_PER_TASK", 1000)
    pages_df = spark.range(20_000).selectExpr(
        "id AS page_id",
        "1L AS instance_id",
        "array('m') AS datapoints",
        "array(id * 1000) AS times",
        "array(array('1')) AS cells",
    )
    partition_counts_df = (
        refetches.settled_readings(stage(pages_df))
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [size for (size,) in collect_sorted_rows(partition_counts_df, "count")]
    assert sum(sizes) == 20_000 and max(sizes) < 2000

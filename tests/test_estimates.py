"""Test sketch-based approximations against exact results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from opsloom.network.alerts import find_noisy_devices
from opsloom.plans.extracts.queries import approx_field_profile
from opsloom.plans.network.queries import (
    approx_latency_percentiles,
    approx_noisy_devices,
)
from opsloom.plans.servicedesk.queries import approx_active_tasks
from opsloom.servicedesk.activity import estimate_active_tasks
from tests.support import sort_rows, collect_sorted_rows, run_sql, get_sample_dir


@pytest.fixture(params=["largest", "awkward"])
def tables(request, awkward_tables):
    return get_sample_dir("sf0.1") if request.param == "largest" else awkward_tables


def pair_with_exact_results(estimates_df, data_dir, sql):
    return zip(
        collect_sorted_rows(estimates_df),
        sort_rows(run_sql(data_dir, sql)[1]),
        strict=True,
    )


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, tables):
    sql = """-- uses: samples, customers
        SELECT customer_code, month_start, count(*), list(latency ORDER BY latency)
        FROM samples LEFT JOIN customers USING (device_id)
        WHERE source_name = 'ping' AND latency IS NOT NULL
        GROUP BY 1, 2
    """
    for estimate, exact in pair_with_exact_results(
        approx_latency_percentiles(spark, tables), tables, sql
    ):
        assert estimate[:3] == exact[:3]
        n, latencies = exact[2:]
        for value, q in zip(estimate[3:], (0.5, 0.95, 0.99), strict=True):
            min_rank = math.floor((q - 0.005) * n)
            max_rank = math.ceil((q + 0.005) * n)
            assert (
                latencies[max(min_rank, 1) - 1]
                <= value
                <= latencies[min(max_rank, n) - 1]
            )


def test_active_task_estimates_are_within_five_percent(spark, tables):
    sql = """-- uses: tasks
        SELECT DISTINCT group_name, day, count(*) OVER today, count(DISTINCT id) OVER today,
               count(DISTINCT id) OVER (
                   PARTITION BY group_name ORDER BY day RANGE INTERVAL 6 DAY PRECEDING
               )
        FROM (SELECT group_name, id, sys_updated_on_utc::DATE AS day FROM tasks)
        WHERE id <> '' AND day IS NOT NULL
        WINDOW today AS (PARTITION BY group_name, day)
    """
    for estimate, exact in pair_with_exact_results(
        approx_active_tasks(spark, tables), tables, sql
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_duplicates_do_not_change_estimates_above_sketch_capacity(spark):
    def compute_estimates(copies: int, partitions: int) -> list[tuple]:
        records_df = spark.range(0, 100_000 * copies, 1, partitions).selectExpr(
            "named_struct('value', string(id % 100000)) AS sys_id",
            "named_struct('value', printf('2024-04-0%d 10:00:00', id % 2 + 1)) AS sys_updated_on",
            "named_struct('display_value', 'Desk') AS assignment_group",
        )
        return collect_sorted_rows(
            estimate_active_tasks(records_df), "day", "tasks_day", "tasks_week"
        )

    baseline = compute_estimates(copies=1, partitions=1)
    assert baseline[1][1:] == pytest.approx((50_000, 100_000), rel=0.05)
    assert compute_estimates(copies=3, partitions=7) == baseline


def test_field_profiles_are_exact_except_for_distinct_counts(spark, tables):
    sql = """-- uses: leaves
        SELECT entity, field_name, count(*), max(length(field_value)), count(DISTINCT field_value)
        FROM leaves WHERE kind = 'VARCHAR' GROUP BY 1, 2
    """
    for estimate, exact in pair_with_exact_results(
        approx_field_profile(spark, tables), tables, sql
    ):
        assert estimate[:4] == exact[:4]
        assert estimate[4] == pytest.approx(exact[4], rel=0.05, abs=2)


def assert_heavy_hitters(
    actual: list[tuple], exact_counts: dict[int, int], total: int
) -> None:
    assert {key for key, n in exact_counts.items() if n >= 0.01 * total} <= {
        row[0] for row in actual
    }
    for device_id, deliveries, total_deliveries in actual:
        assert total_deliveries == total and exact_counts[device_id] >= 0.008 * total
        assert abs(deliveries - exact_counts[device_id]) <= 0.002 * total


def test_finds_all_noisy_devices(spark, tables):
    counts = dict(
        run_sql(tables, "SELECT device_id, count(*) FROM alerts GROUP BY 1")[1]
    )
    assert_heavy_hitters(
        collect_sorted_rows(approx_noisy_devices(spark, tables)),
        counts,
        sum(counts.values()),
    )


def test_finds_noisy_devices_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    hot_key = F.when(bucket < 300, -1).when(bucket < 310, -2).when(bucket < 317, -3)
    alerts_df = spark.range(0, 400_000, 1, 8).select(
        F.coalesce(hot_key, "id").alias("device_id")
    )
    assert_heavy_hitters(
        collect_sorted_rows(find_noisy_devices(alerts_df)),
        {-1: 120_000, -2: 4000},
        400_000,
    )

"""Tests for query plan properties that matter at cluster scale."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from opsloom import session
from opsloom.network import samples
from opsloom.operators import joins
from opsloom.plans.catalog import get_all_queries
from tests.support import (
    create_df,
    get_query_plan,
    collect_sorted_rows,
    get_sample_dir,
    watching_writes,
    with_settings,
)

QUERIES = get_all_queries()
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
JSON_PARSE_PLAN_MARKER = "from_json(ArrayType(VariantType"


def test_skew_join_splits_hot_key_when_lookup_side_is_aggregated(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("key")
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        key, F.xxhash64("id").alias("payload")
    )
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    with with_settings(spark, NO_BROADCAST_CONF | low_threshold_conf):
        joined_df = joins.lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(collect_sorted_rows(joined_df)) == 60_000
        assert "skew=true" in get_query_plan(joined_df)


def test_join_side_is_broadcast_only_when_measured_size_is_within_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    with with_settings(spark, NO_BROADCAST_CONF):
        for text, expect_broadcast in (("short", True), ("long" * 500, False)):
            join_side = joins.SizeAwareJoinSide(
                create_df(spark, "id long, text string", [(1, text)]), "id"
            )
            assert (
                "Broadcast" in get_query_plan(join_side.join_to(spark.range(9)))
            ) == expect_broadcast


def test_skewed_device_samples_are_split_into_bounded_slices(spark):
    page_id = F.col("id")
    pages_df = spark.range(150_000).select(
        page_id.alias("page_id"),
        F.when(page_id % 3 == 0, 0).otherwise(page_id % 9000).alias("instance_id"),
        F.array(page_id * 40_000).alias("times"),
        F.lit([["1", "0"]]).alias("cells"),
    )
    sources_df = spark.range(9000).selectExpr(
        "id AS instance_id", "id AS device_id", "'hoststatus' AS source_name"
    )
    slices = samples.classify_status(pages_df, sources_df).groupBy(
        "device_id", samples.sample_slice_index()
    )
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            slices.count().filter("device_id = 0"), "count"
        )
    ]
    assert sum(sizes) == 50_000 and max(sizes) < 1000 and len(sizes) < 100


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("sla_attainment", "work_notes"),
        ("task_reassignments", "short_description"),
        ("device_availability", "datapoints"),
        ("monitoring_link_audit", "cells"),
        ("missed_task_changes", "display_value"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_tables, name, unread):
    schemas = re.findall(
        r"ReadSchema: .*", get_query_plan(QUERIES[name](spark, sample_tables))
    )
    assert schemas and not any(unread in schema for schema in schemas)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("assignee_workload", "EqualTo(entity,sys_user)"),
        ("alert_count", "LessThan(ts,"),
        ("write_clustered_tasks", "StringStartsWith(closed_at_display_value"),
        ("ordered_page", "LessThanOrEqual(row_offset"),
        ("busiest_ports", "row_number(), 10, Partial"),
        ("task_backlog_daily", "row_number(), 1, Partial"),
        ("latest_job_card_versions", "row_number(), 1, Partial"),
    ],
)
def test_filters_and_limits_are_pushed_down(spark, sample_tables, name, pushed):
    assert pushed in get_query_plan(QUERIES[name](spark, sample_tables))


@pytest.mark.parametrize(
    "name", ["scan_json_envelope", "assignee_workload", "union_pages"]
)
def test_response_body_is_parsed_once_in_jvm(spark, sample_tables, name):
    plan = get_query_plan(QUERIES[name](spark, sample_tables))
    assert plan.count(JSON_PARSE_PLAN_MARKER) == 1 and "Python" not in plan


@pytest.mark.parametrize("name", ["export_entity_snapshot", "snapshot_diff"])
def test_snapshot_jobs_parse_each_response_body_once(spark, name):
    with watching_writes((plans := []).append):
        QUERIES[name](spark, get_sample_dir("sf0.001"))
    assert "".join(plans).count(JSON_PARSE_PLAN_MARKER) == 1


@pytest.mark.parametrize(
    "name", ["device_availability", "ping_averages", "bandwidth_usage"]
)
def test_pages_are_filtered_by_source_before_explode(spark, sample_tables, name):
    plan_top_down = get_query_plan(QUERIES[name](spark, sample_tables))
    assert plan_top_down.index("Generate") < plan_top_down.index(
        "BroadcastHashJoin LeftSemi"
    )


def test_month_filter_prunes_fact_table_partitions(spark, warehouse):
    QUERIES["metric_fact_table"](
        spark, get_sample_dir("sf0.001"), output=warehouse.location
    )
    facts_df = warehouse.table("metric_facts").read()
    april_df = facts_df.filter("day BETWEEN '2024-04-01' AND '2024-04-30'")
    assert re.search(
        r"PartitionFilters: .*day#\d+ >= 2024-04-01", get_query_plan(april_df)
    )


def test_min_max_stats_allow_skipping_most_files_for_each_time_column(
    spark, sample_tables, warehouse
):
    many_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "30",
    }
    with with_settings(spark, many_files_conf):
        QUERIES["write_clustered_tasks"](
            spark, sample_tables, output=warehouse.location
        )
    stored_df = warehouse.table("task_deliveries").read()
    row_groups = [
        pq.read_metadata(urlparse(file).path).row_group(0)
        for file in stored_df.inputFiles()
    ]
    for column, lookup_value in [
        ("sys_updated_on_value", "2024-04-03 12"),
        ("closed_at_display_value", "17-04-2024 12"),
        ("sys_created_on_value", "2024-03-20 12"),
    ]:
        column_stats = [
            group.column(stored_df.columns.index(column)).statistics
            for group in row_groups
        ]
        assert (
            sum(s.has_min_max and s.min <= lookup_value <= s.max for s in column_stats)
            <= len(row_groups) / 3
        )


def test_stage_writes_under_session_shared_root(spark):
    staged_df = session.stage(spark.range(1))
    assert all(
        session.get_shared_root(spark) in file for file in staged_df.inputFiles()
    )


def test_staging_scope_cleans_up_only_its_own_files(spark):
    def create_staged_file() -> Path:
        return Path(urlparse(session.stage(spark.range(1)).inputFiles()[0]).path)

    unscoped_file = create_staged_file()
    with session.releasing_stages(spark):
        scoped_files = [
            create_staged_file(),
            *session.run_concurrently(spark, create_staged_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(
        file.parent.exists() for file in scoped_files
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_local_mode_without_checkpoint_dir_falls_back_to_temp_dir(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(session.tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[8]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    spark = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        session.get_shared_root(spark)
        == session.get_shared_root(spark)
        == str(*tmp_path.iterdir())
    )

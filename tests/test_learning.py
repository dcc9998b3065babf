"""Tests for models and incident grouping, using held-out data or synthetic patterns."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from opsloom.functions.times import DAY_MS, epoch_millis, time_literal
from opsloom.network import incidents
from opsloom.plans import CUT_OFF
from opsloom.plans.network.queries import (
    device_profile_clusters,
    outage_incident_grouping,
)
from opsloom.plans.servicedesk import queries
from opsloom.servicedesk import models
from opsloom.sources.landing import read_tables
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
    get_sample_dir,
)


def test_breach_predictions_have_no_label_leakage(spark, sample_tables, warehouse):
    records = read_tables(spark, sample_tables, "sla_records", "task_records")
    examples_df = models.build_breach_examples(*records)
    is_before_cutoff = F.col("started_at") < time_literal(CUT_OFF)
    flipped_df = examples_df.withColumn(
        "breached", F.col("breached") == is_before_cutoff
    )
    original_predictions, flipped_predictions = (
        dict(
            collect_sorted_rows(
                models.predict_breaches(df, CUT_OFF, warehouse).drop("breached")
            )
        )
        for df in (examples_df, flipped_df)
    )
    assert original_predictions == pytest.approx(flipped_predictions, abs=1e-6)


def test_routing_model_beats_majority_class_baseline_on_holdout(spark, warehouse):
    tables = get_sample_dir("sf0.1")
    predictions = collect_sorted_rows(
        queries.task_routing_model(spark, tables, output=warehouse.location)
    )
    sql = """-- uses: current_tasks
        SELECT id, if(state.value = '7', group_name, NULL)
        FROM current_tasks WHERE opened_at_utc >= '2024-04-15'
    """
    assert_same_rows([row[:2] for row in predictions], run_sql(tables, sql)[1])
    accuracy = np.mean(
        [actual == predicted for _, actual, predicted in predictions if actual]
    )
    scores = warehouse.table("task_routing_model_scores").read().first()
    assert scores.model_accuracy == pytest.approx(accuracy)
    assert accuracy >= scores.constant_accuracy + 0.3
    texts_df = create_df(
        spark, "text string", [("tunnel keeps dropping",), ("TUNNEL keeps Dropping",)]
    )
    saved_model = PipelineModel.load(scores.model_path)
    assert (
        len(set(collect_sorted_rows(saved_model.transform(texts_df), "prediction")))
        == 1
    )


def test_models_handle_single_class_training_data(spark, warehouse):
    before_cutoff = CUT_OFF - timedelta(days=1)
    tasks = [("a", before_cutoff, "", "Desk"), ("b", CUT_OFF, "unseen words", "Field")]
    schema = "sys_id string, opened_at timestamp_ntz, text string, actual_group string"
    predictions_df = models.predict_groups(
        create_df(spark, schema, tasks), CUT_OFF, warehouse
    )
    assert collect_sorted_rows(predictions_df) == [("b", "Field", "Desk")]

    schema = "sys_id string, started_at timestamp_ntz, breached boolean"
    sla_df = create_df(
        spark, schema, [("a", before_cutoff, False), ("b", CUT_OFF, None)]
    )
    sla_df = sla_df.withColumns(
        dict.fromkeys(models.BREACH_FEATURES, F.lit(None).cast("string"))
    )
    assert collect_sorted_rows(models.predict_breaches(sla_df, CUT_OFF, warehouse)) == [
        ("b", None, 0.0)
    ]


def test_cluster_inertia_does_not_exceed_latency_quartile_baseline(spark, warehouse):
    tables = get_sample_dir("sf0.1")
    devices = collect_sorted_rows(
        device_profile_clusters(spark, tables, output=warehouse.location)
    )
    sql = """-- uses: samples
        SELECT device_id, avg(latency) FILTER (latency >= 0) AS a,
               avg(packet_loss) FILTER (packet_loss >= 0) AS b
        FROM samples WHERE source_name = 'ping' GROUP BY 1 HAVING a + b IS NOT NULL
    """
    assert_same_rows([row[:3] for row in devices], run_sql(tables, sql)[1])
    points = np.log1p([row[1:3] for row in devices])
    labels = np.array([row[3] for row in devices])
    clusters = [points[labels == cluster_id] for cluster_id in range(4)]
    quartiles = np.array_split(points[points[:, 0].argsort()], 4)
    inertias = [
        sum(len(group) * group.var(axis=0).sum() for group in groups)
        for groups in (clusters, quartiles)
    ]
    assert inertias[0] <= inertias[1]
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    nearest_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest_labels == labels) >= 0.97
    saved_centroids = collect_sorted_rows(
        warehouse.table("device_cluster_centres").read()
    )
    assert np.allclose([row[1:3] for row in saved_centroids], centroids)


def test_injected_fault_forms_one_incident_among_random_outages(spark):
    rng = random.Random(1)
    start = datetime(2024, 3, 1)
    fault_ts = datetime(2024, 3, 20, 2, 50)
    outages = [(n, start + timedelta(days=rng.uniform(0, 15))) for n in range(60)]
    outages += [(n, start + timedelta(days=rng.uniform(25, 60))) for n in range(60)]
    outages += [
        (n, fault_ts + timedelta(minutes=5 * abs(n - 7))) for n in range(20)
    ] + [(45, fault_ts)]
    samples = [
        (
            device_id,
            DAY_MS,
            epoch_millis(ts + timedelta(hours=hours)),
            page_id,
            hours,
            hours == 0,
        )
        for page_id, (device_id, ts) in enumerate(outages)
        for hours in (0, 2)
    ]
    devices = [
        (n, [{"name": "cmdb.customer_code", "value": "AB"[n // 30]}]) for n in range(60)
    ]
    alerts = [(1, 3, fault_ts), (1, 3, fault_ts), (2, 4, fault_ts - timedelta(days=2))]
    tasks = [(5, fault_ts + timedelta(hours=1))] * 2
    status_schema = "device_id int, slice_ms long, time_ms long, page_id int, position int, down boolean"
    device_schema = (
        "device_id int, inherited_properties array<struct<name:string,value:string>>"
    )
    members_df = incidents.incident_members(
        create_df(spark, status_schema, samples),
        create_df(spark, device_schema, devices),
        create_df(spark, "alert_id int, device_id int, ts timestamp_ntz", alerts),
        create_df(spark, "device_id int, opened_at timestamp_ntz", tasks),
    )
    multi_device_df = incidents.summarize_incidents(members_df).filter("devices > 1")
    columns = (
        "customer_code",
        "started_at",
        "first_cause_device_id",
        "devices",
        "alerts",
        "tasks",
    )
    assert collect_sorted_rows(multi_device_df, *columns) == [
        ("A", fault_ts, 7, 20, 1, 2)
    ]


def test_correlated_outages_are_grouped_across_customers(spark):
    rng = random.Random(2)
    start = datetime(2024, 3, 1)
    fault_times = [
        start + timedelta(days=3 * n, hours=rng.randrange(24)) for n in range(20)
    ]
    outages = [(n, ts) for ts in fault_times for n in range(10)]
    outages += [
        (n, ts + timedelta(hours=24 + n % 3))
        for ts in fault_times[:8]
        for n in range(10, 14)
    ]
    # Each of these devices has one outage that coincides with a fault; its others are random.
    outages += [(20 + i, ts) for i, ts in enumerate(fault_times)]
    outages += [
        (n % 40 + 20, start + timedelta(days=rng.uniform(0, 60))) for n in range(160)
    ]
    samples = [
        (
            device_id,
            DAY_MS,
            epoch_millis(ts) + offset_ms,
            page_id,
            offset_ms,
            offset_ms == 0,
        )
        for page_id, (device_id, ts) in enumerate(outages)
        for offset_ms in (0, 60_000)
    ]
    devices = [
        (n, [{"name": "cmdb.customer_code", "value": "ABCDE"[n % 5]}])
        for n in range(60)
    ]
    status_schema = "device_id int, slice_ms long, time_ms long, page_id int, position int, down boolean"
    device_schema = (
        "device_id int, inherited_properties array<struct<name:string,value:string>>"
    )
    members_df = incidents.incident_members(
        create_df(spark, status_schema, samples),
        create_df(spark, device_schema, devices),
        create_df(spark, "alert_id int, device_id int, ts timestamp_ntz", []),
        create_df(spark, "device_id int, opened_at timestamp_ntz", []),
    )
    incident_devices_df = members_df.groupBy("incident_id").agg(
        F.sort_array(F.collect_list("device_id")).alias("who")
    )
    expected = [([*range(10)],)] * 20 + [([10, 11, 12, 13],)] * 8
    assert (
        collect_sorted_rows(incident_devices_df.filter("size(who) > 1"), "who")
        == expected
    )


def test_every_outage_is_in_exactly_one_incident(spark, awkward_tables):
    incident_rows = collect_sorted_rows(
        outage_incident_grouping(spark, awkward_tables), "incident_id", "outages"
    )
    ((outage_count,),) = run_sql(
        awkward_tables, "-- uses: outages\nSELECT count(*) FROM outages"
    )[1]
    assert (
        len(dict(incident_rows)) == len(incident_rows)
        and sum(dict(incident_rows).values()) == outage_count
    )

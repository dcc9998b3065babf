"""Tests that streams match batch results regardless of arrival order, failures and restarts."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql.streaming import DataStreamWriter

from opsloom.functions.times import epoch_millis
from opsloom.plans.streaming import queries
from opsloom.sources.landing import stream_table
from opsloom.streaming.network import stream_alert_bursts
from tests.support import SimulatedJobFailure, append_landed_rows, collect_sorted_rows

# Maps each job to its input streams and the last table it commits in a micro-batch.
JOBS = {
    "stream_sync_tasks": (["task_records"], "live_task_rejects"),
    "stream_sync_users": (["api_pages"], "live_sys_user"),
    "stream_sla_change_log": (["sla_records"], "sla_change_log"),
    "stream_breach_notices": (["sla_records", "task_records"], "breach_notice"),
    "stream_daily_availability": (["sample_pages"], "daily_availability"),
    "stream_outages": (["sample_pages"], "outage"),
    "stream_alert_storms": (["alerts"], "alert_burst_alerts"),
    "stream_current_job_cards": (["job_card_versions"], "current_job_card"),
}


def test_late_alert_merges_two_bursts_in_running_stream(spark, tmp_path, warehouse):
    def append_alerts(*minutes: int) -> str:
        times = {minute: datetime(2024, 4, 1, 0, minute) for minute in minutes}
        return append_landed_rows(
            tmp_path,
            "alerts",
            [{"alert_id": m, "device_id": 1, "ts": times[m]} for m in times],
        )

    table = warehouse.table("bursts")
    alerts_df = stream_table(spark, append_alerts(0, 1, 21, 50), "alerts")
    query = stream_alert_bursts(alerts_df, table, interval="1 second")
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(table.read(), "alerts") == [(1,), (1,), (2,)]
        append_alerts(11, 21)
        query.processAllAvailable()
        assert collect_sorted_rows(table.read(), "alerts") == [(1,), (4,)]
    finally:
        query.stop()


@pytest.mark.parametrize(
    "name",
    [
        "stream_daily_availability",
        "stream_outages",
        "stream_alert_storms",
        "stream_sla_change_log",
        "stream_breach_notices",
    ],
)
def test_micro_batch_does_not_read_old_state_partitions(
    spark, tmp_path, warehouse, name
):
    def append_and_run(day: int):
        ts = datetime(2024, 4, day, 12)
        page = {"times": [epoch_millis(ts)] * 2, "cells": [["", "999"], ["", "0"]]}
        field_values = {
            "sys_id": "k",
            "task": "k",
            "has_breached": "true",
            "assigned_to": f"u{day}",
        }
        record = {
            field: {"value": value}
            for field, value in (field_values | {"sys_updated_on": str(ts)}).items()
        }
        row = {
            "page_id": day,
            "instance_id": 1,
            "alert_id": day,
            "device_id": 1,
            "ts": ts,
        }
        for stream in JOBS[name][0]:
            append_landed_rows(tmp_path, stream, [row | page | record])
        getattr(queries, name)(spark, str(tmp_path), output=warehouse.location)

    instance_row = {
        "instance_id": 1,
        "datasource_id": 1,
        "device_id": 1,
        "datasource_name": "HostStatus",
    }
    for static_table in ("datasources", "instances"):
        append_landed_rows(tmp_path, static_table, [instance_row])
    append_and_run(1)
    old_state_files = list(tmp_path.glob("warehouse/*/data/*/day=2024-04-01/*.parquet"))
    for file in old_state_files:
        file.write_text("Damaged for the test, so that reading it fails.")
    append_and_run(20)
    assert old_state_files and list(tmp_path.glob("warehouse/*/data/*/day=2024-04-20"))


def register_with_post_batch_failure(
    writer, process_batch, original_foreach_batch=DataStreamWriter.foreachBatch
):
    def process_and_fail(batch_df, batch_id):
        process_batch(batch_df, batch_id)
        raise SimulatedJobFailure

    return original_foreach_batch(writer, process_and_fail)

"""Tests for API ingestion, with services stubbed as plain functions."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from opsloom.servicedesk.entities import TASKS
from opsloom.servicedesk.sync import sync_pages
from opsloom.sources import client
from opsloom.sources.client import ServiceClient
from opsloom.sources.cursor_pages import CursorChains
from opsloom.sources.offset_pages import OffsetScans
from opsloom.sources.service import land_samples, land_scans
from tests.support import create_df, collect_sorted_rows

NOW = datetime(2024, 5, 1)
SCANS_SCHEMA = (
    "feed string, entity string, run_at timestamp_ntz, scan_id bigint, page_limit int"
)
NO_WAIT_OPTIONS = {
    "attempts": 3,
    "retry_wait": 0,
    "rate_limit_wait": 0,
    "page_pause": 0,
}


def test_retry_delay_depends_on_failure_type(monkeypatch):
    delays = []
    responses = iter([(429, ""), None, (200, '{"result": [1'), (200, '{"result": []}')])
    monkeypatch.setattr(client.time, "sleep", delays.append)

    def fetch(request):
        if (response := next(responses)) is None:
            raise TimeoutError
        return response

    attempts = list(
        ServiceClient(fetch).read_by_offset({}, ["result"], limit=10, first=0, stride=1)
    )
    assert [attempt.http_status for attempt in attempts] == [429, None, 200, 200]
    assert delays == [0.3, 60.0, 5.0, 5.0]


def test_client_with_zero_delays_never_sleeps(monkeypatch):
    monkeypatch.setattr(client.time, "sleep", (delays := []).append)
    service = ServiceClient(lambda request: (503, ""), **NO_WAIT_OPTIONS)
    assert len(list(service.read_by_cursor({}, ["time"], ["next"]))) == 3 and not delays


def test_programming_error_in_fetch_is_not_treated_as_timeout():
    service = ServiceClient(
        lambda request: request.subject["absent"], **NO_WAIT_OPTIONS
    )
    with pytest.raises(KeyError):
        list(service.read_by_offset({}, ["result"], limit=10, first=0, stride=1))


def test_all_records_are_ingested_for_any_page_size_and_rerun_fills_gaps(
    spark, warehouse
):
    def make_client(failing_offset):
        def fetch(request):
            if request.offset == failing_offset:
                return 503, "busy"
            step = 2 if request.query == "even" else 1
            matching_records = [{"n": n, "x": n} for n in range(0, 40, step)]
            page = matching_records[request.offset : request.offset + request.limit]
            return 200, json.dumps(
                {"result": [{f: r[f] for f in request.fields} for r in page]}
            )

        return ServiceClient(fetch, "even", ["n"], **NO_WAIT_OPTIONS)

    scans_df = create_df(
        spark, SCANS_SCHEMA, [("poll", "task", NOW, size, size) for size in (3, 5, 50)]
    )
    table = warehouse.table("pages")
    first_run_df = land_scans(scans_df, make_client(failing_offset=6), table, lanes=3)
    assert collect_sorted_rows(
        OffsetScans(first_run_df).failures(), "scan_id", "first_missing_offset"
    ) == [(3, 6)]

    rerun_df = land_scans(scans_df, make_client(failing_offset=None), table, lanes=3)
    assert collect_sorted_rows(
        rerun_df.exceptAll(first_run_df).select("scan_id").distinct()
    ) == [(3,)]
    assert collect_sorted_rows(rerun_df, "page_id") == [
        (n + 1,) for n in range(rerun_df.count())
    ]
    records_df = (
        OffsetScans(rerun_df)
        .records()
        .select("scan_id", "record_offset", F.to_json("record"))
    )
    assert collect_sorted_rows(records_df) == [
        (s, n, f'{{"n":{2 * n}}}') for s in (3, 5, 50) for n in range(20)
    ]


def test_single_connection_reads_runs_sequentially_when_scan_ids_overlap(
    spark, warehouse
):
    requests = []

    def fetch(request):
        requests.append(request)
        return 404, str(len(requests))

    runs = [
        ("poll", entity, NOW.replace(day=day))
        for entity in ("task", "user")
        for day in (1, 2, 3)
    ]
    scans = [(*run, scan_id, 10) for run in runs for scan_id in (1, 2)]
    service = ServiceClient(fetch, connections=1, **NO_WAIT_OPTIONS)
    pages_df = land_scans(
        create_df(spark, SCANS_SCHEMA, scans[::-1]),
        service,
        warehouse.table("pages"),
        lanes=2,
    )
    assert collect_sorted_rows(
        pages_df, "page_id", "feed", "entity", "run_at", "scan_id", "body"
    ) == [(n + 1, *scans[n // 2][:4], str(n + 1)) for n in range(24)]


def test_cursor_pagination_stops_on_last_page_cycle_or_failure(spark, warehouse):
    next_cursors = {
        1: {"": "a", "a": "b", "b": None},
        2: {"": "a", "a": "a"},
        3: {"": "lost"},
    }

    def fetch(request):
        cursors = next_cursors[request.subject["instance_id"]]
        if request.cursor not in cursors:
            return 200, "<html>"
        data = {
            "dataPoints": request.fields,
            "time": [2, 1],
            "values": [[1.5], ["No Data"]],
        }
        return 200, json.dumps(
            {"data": data, "nextPageParams": cursors[request.cursor]}
        )

    instances_df = create_df(
        spark, "device_id bigint, instance_id bigint", [(9, n) for n in next_cursors]
    )
    service = ServiceClient(fetch, fields=["average"], **NO_WAIT_OPTIONS)
    pages_df = land_samples(instances_df, service, warehouse.table("sample_pages"), NOW)
    payloads_df = pages_df.select("datapoints", "times", "cells").distinct()
    assert collect_sorted_rows(payloads_df) == [
        (["average"], [2, 1], [["1.5"], ["No Data"]])
    ]
    chains = CursorChains(pages_df)
    assert collect_sorted_rows(
        chains.outcomes(chains.visited()), "instance_id", "outcome", "pages"
    ) == [
        (1, "complete", 3),
        (2, "loop", 2),
        (3, "broken", 1),
    ]


def test_single_connection_requests_in_order_and_maps_responses_to_instances(
    spark, warehouse
):
    requested_ids = []

    def fetch(request):
        requested_ids.append(instance_id := request.subject["instance_id"])
        data = {"time": [instance_id, len(requested_ids)]}
        return 200, json.dumps(
            {"data": data, "nextPageParams": (request.cursor + "x")[:2]}
        )

    instances_df = spark.range(1500).selectExpr(
        "id % 7 AS device_id", "id AS instance_id"
    )
    service = ServiceClient(fetch, connections=1, **NO_WAIT_OPTIONS)
    pages_df = land_samples(instances_df, service, warehouse.table("pages"), NOW)
    assert collect_sorted_rows(
        pages_df, "page_id", "instance_id", "page_params", "times"
    ) == [(n + 1, n // 3, "x" * (n % 3), [n // 3, n + 1]) for n in range(4500)]


def test_rerun_ingests_only_failed_instances_and_all_failures_are_recorded(
    spark, warehouse
):
    def ingest(failing_requests: set[tuple[int, str]]):
        def fetch(request):
            if (request.subject["instance_id"], request.cursor) in failing_requests:
                return 503, "busy"
            next_cursor = None if request.cursor else "second"
            return 200, json.dumps(
                {"data": {"time": request.period}, "nextPageParams": next_cursor}
            )

        period = datetime(1970, 1, 1), datetime(1970, 1, 1, 0, 0, 1)
        return land_samples(
            instances_df, ServiceClient(fetch, **NO_WAIT_OPTIONS), table, NOW, period
        )

    instances_df = create_df(
        spark, "device_id bigint, instance_id bigint", [(9, 1), (9, 2), (9, 3)]
    )
    table = warehouse.table("pages")
    assert ingest({(2, "second"), (3, "")}).count() == 3
    pages = collect_sorted_rows(
        ingest({(1, "")}), "instance_id", "page_params", "times"
    )
    assert pages == [
        (n, cursor, [0, 1000]) for n in (1, 2, 3) for cursor in ("", "second")
    ]
    failures = collect_sorted_rows(
        table.companion("failures").read(), "instance_id", "page_params", "gave_up"
    )
    assert failures == [(2, "second", True)] * 3 + [(3, "", True)] * 3


def test_landed_pages_can_be_synced_to_entity_table(spark, warehouse):
    def fetch(request):
        field_values = {
            "sys_updated_on": "2024-04-30 23:30:00",
            "description": "d" * 500,
        }
        records = [
            {
                name: {"value": value}
                for name, value in (field_values | {"sys_id": f"t{n}"}).items()
            }
            for n in range(7)[request.offset : request.offset + request.limit]
        ]
        return (200, json.dumps({"result": records})) if records else (404, "")

    scans_df = create_df(spark, SCANS_SCHEMA, [("poll", "task", NOW, 1, 3)])
    pages_df = land_scans(
        scans_df, ServiceClient(fetch, **NO_WAIT_OPTIONS), warehouse.table("pages")
    )
    synced_df = sync_pages(pages_df, TASKS, warehouse.table("task"))
    assert collect_sorted_rows(
        synced_df, "sys_id", "description_value", "sys_updated_on_aest"
    ) == [(f"t{n}", "d" * 500, datetime(2024, 5, 1, 9, 30)) for n in range(7)]

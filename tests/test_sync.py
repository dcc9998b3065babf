from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, datetime

import pytest

from opsloom.plans.servicedesk import queries
from opsloom.plans.streaming.queries import stream_sync_users
from opsloom.servicedesk.entities import TASKS, USERS
from tests.support import SimulatedJobFailure, append_landed_rows, collect_sorted_rows

POLLED_AT = datetime(2024, 4, 6, 17)


def pairs(**fields: str | None) -> dict:
    return {
        name: {"value": value, "display_value": value} for name, value in fields.items()
    }


def make_delivery(
    delivery_id: int,
    sys_id: str | None,
    updated_on: str = "2024-04-06 16:30:00",
    **fields,
) -> dict:
    record = pairs(sys_id=sys_id, sys_updated_on=updated_on, **fields)
    return {"delivery_id": delivery_id, "polled_at": POLLED_AT, **record}


def make_user_page(page_id: int, body: object, status: int = 200) -> dict:
    scan_metadata = {
        "feed": "poll",
        "entity": "sys_user",
        "run_at": POLLED_AT,
        "scan_id": page_id,
    }
    response = {"http_status": status, "body": json.dumps(body)}
    return scan_metadata | response | {"page_id": page_id, "page_offset": 0}


def test_lookback_window_includes_lower_bound_and_in_progress_slas(spark, tmp_path):
    records = [
        make_delivery(1, "on the bound", "2024-04-06 15:00:00"),
        make_delivery(2, "a second too old", "2024-04-06 14:59:59", stage="completed"),
        make_delivery(3, "running", "unknown", stage="in_progress"),
    ]
    synced_df = queries.sync_task_slas(
        spark, append_landed_rows(tmp_path, "sla_records", records), dry_run=True
    )
    assert collect_sorted_rows(synced_df, "sys_id") == [("on the bound",), ("running",)]


def test_dry_run_with_field_list_writes_no_tables(spark, tmp_path, warehouse):
    record = make_delivery(1, "a", state="2", opened_at="16-01-2024 00:30:00")
    entity = replace(TASKS, fields=["STATE"], time_fields=[], date_fields=["opened_at"])
    synced_df = queries.sync_tasks(
        spark,
        append_landed_rows(tmp_path, "task_records", [record]),
        output=warehouse.location,
        entity=entity,
        dry_run=True,
    )
    assert collect_sorted_rows(synced_df) == [
        ("2", "2", date(2024, 1, 16), "a", POLLED_AT)
    ]
    assert warehouse.table_names() == []


def test_incremental_sync_upserts_idempotently_across_failures_and_reruns(
    spark, tmp_path, warehouse, stop_before
):
    first_batch = [
        make_delivery(1, "a", state="1"),
        make_delivery(2, "b", state="1"),
        make_delivery(3, ""),
    ]
    second_batch = [
        make_delivery(4, "b", state=""),
        make_delivery(5, "B", state="2"),
        make_delivery(6, "k" * 191),
    ]
    poll_paths = [
        append_landed_rows(tmp_path / str(i), "task_records", rows)
        for i, rows in enumerate([first_batch, second_batch])
    ]
    queries.sync_tasks(spark, poll_paths[0], output=warehouse.location)
    stop_before("task/commits")
    with pytest.raises(SimulatedJobFailure):
        queries.sync_tasks(spark, poll_paths[1], output=warehouse.location)
    for poll_path in reversed(poll_paths):
        synced_df = queries.sync_tasks(spark, poll_path, output=warehouse.location)
        assert collect_sorted_rows(synced_df, "sys_id", "state_value") == [
            ("B", "2"),
            ("a", "1"),
            ("b", None),
        ]
    rejects_df = warehouse.table("task_rejects").read()
    assert collect_sorted_rows(rejects_df, "delivery_id", "reject_reason") == [
        (3, "other"),
        (6, "truncation"),
    ]


def test_user_schema_evolves_as_new_fields_appear(spark, tmp_path, warehouse):
    def run_sync():
        entity = replace(USERS, leading_fields=())
        return queries.sync_users(
            spark, str(tmp_path), output=warehouse.location, entity=entity
        )

    recent_update = {"sys_updated_on": str(POLLED_AT)}
    append_landed_rows(
        tmp_path,
        "api_pages",
        [make_user_page(1, {"result": [pairs(sys_id="a", **recent_update)]})],
    )
    assert "u.desk_value" not in run_sync().columns
    field_name_by_key = {"b": "u.desk", "c": "u.DESK"}
    new_records = [
        pairs(sys_id=key, **recent_update, **{name: key})
        for key, name in field_name_by_key.items()
    ]
    append_landed_rows(
        tmp_path,
        "api_pages",
        [
            make_user_page(2, {"result": new_records}),
            make_user_page(3, {"error": "busy"}),
        ],
    )
    assert collect_sorted_rows(run_sync(), "sys_id", "`u.desk_value`") == [
        ("a", None),
        ("b", "b"),
        ("c", "c"),
    ]
    bad_pages_df = warehouse.table("sys_user_bad_pages").read()
    assert collect_sorted_rows(bad_pages_df, "page_id", "reject_reason") == [
        (3, "no_array")
    ]


@pytest.mark.parametrize("sync", [queries.sync_users, stream_sync_users])
def test_source_field_names_do_not_collide_with_internal_columns(spark, tmp_path, sync):
    internal_names = "position page_id run_at record updated_at data_timestamp _key _rank _place".split()
    source_fields = pairs(
        **{name: name for name in internal_names},
        State="x",
        state="x",
        a="a",
        a_display="b",
    )
    record = pairs(sys_id="k", sys_updated_on=str(POLLED_AT)) | source_fields
    synced_df = sync(
        spark,
        append_landed_rows(
            tmp_path, "api_pages", [make_user_page(1, {"result": [record]})]
        ),
    )
    columns = [f"{name}_value" for name in (*internal_names, "state", "a_display")]
    assert collect_sorted_rows(
        synced_df, *columns, "a_display_value_2", "data_timestamp"
    ) == [(*internal_names, "x", "a", "b", POLLED_AT)]

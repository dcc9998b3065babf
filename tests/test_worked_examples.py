"""Test reports on small inputs against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime

from opsloom.network import kpis
from opsloom.plans.finance import queries as finance
from opsloom.plans.network import queries as network
from opsloom.plans.servicedesk import queries as servicedesk
from tests.support import create_df, append_landed_rows, collect_sorted_rows

MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)
JUNE = date(2024, 6, 1)
NA = "Not Available"


def deliveries(fields: str, *rows: tuple) -> list[dict]:
    """Build delivery records from tuples of key, update hour on 9 May, and values for `fields`."""
    records = []
    for delivery_id, (key, hour, *values) in enumerate(rows):
        field_values = dict(zip(fields.split(), values), sys_id=key)
        field_values["sys_updated_on"] = f"2024-05-09 {hour:02d}:00:00"
        value_pairs = {
            name: {"value": value, "display_value": value}
            for name, value in field_values.items()
        }
        records.append(
            {
                "delivery_id": delivery_id,
                "polled_at": datetime(2024, 5, 10),
                **value_pairs,
            }
        )
    return records


def make_job_version(job_no: str, changed: str, load_day: int, **fields: str) -> dict:
    return fields | {
        "job_no": job_no,
        "company": "company1",
        "system_modified_at": f"2024-{changed}T08:00:00.1234565+11:00",
        "adf_run_time": f"2024-06-0{load_day} 00:00:00",
    }


def test_job_cards_are_validated_and_defaulted(spark, tmp_path):
    registry_entries = [
        ("job", "J1", "bc_job_card", "g1"),
        ("job", "J1", "bc_gl_entries", "g1"),
        ("job", "J1", "Company2_job_card", "g2"),
        ("job", "J9", "elsewhere", "g9"),
        ("customer", "C1", "bc_customer", None),
        ("customer", "C2", "Company2_customer", None),
    ]
    columns = ("registry", "key_no", "source", "task_guid")
    append_landed_rows(
        tmp_path,
        "key_registry",
        [dict(zip(columns, entry)) for entry in registry_entries],
    )
    append_landed_rows(
        tmp_path, "dimension_codes", [{"code": "AU", "dimension_code": "ENTITY"}]
    )
    latest_fields = {
        "bill_to_customer_no": "C1",
        "sell_to_customer_no": "C2",
        "status": "Open",
    }
    latest_fields |= {"global_dimension_1_code": "AU", "global_dimension_2_code": "AU"}
    latest_fields |= {
        "description": "  ",
        "creation_date": "2024-01-05",
        "ending_date": "",
    }
    versions = [
        make_job_version("J1", "03-01", 1),
        make_job_version("J1", "03-02", 2, **latest_fields),
    ]
    job_cards_df = finance.job_card_dimension(
        spark, append_landed_rows(tmp_path, "job_card_versions", versions)
    )
    assert collect_sorted_rows(job_cards_df.drop("dw_insert_timestamp")) == [
        ("g1", "Company1", "J1", None, "C1", NA, "AU", NA, "Open", "2024-01-05", None)
        + ("2024-03-02 08:00:00.123457", "+11:00"),
        ("g2", "Company2", "J1", None, NA, NA, NA, NA, None, None, None)
        + ("9999-01-01 00:00:00.000000", NA),
    ]


def test_job_status_is_forward_filled_across_month_ends(spark, tmp_path):
    versions = [
        make_job_version("J1", "03-31", 2, status="Open"),
        make_job_version("J1", "05-01", 1, status="Done"),
        make_job_version("J2", "04-30", 1, status="Open"),
    ]
    status_counts_df = finance.job_status_month_end(
        spark, append_landed_rows(tmp_path, "job_card_versions", versions)
    )
    assert collect_sorted_rows(status_counts_df.drop("company")) == [
        (date(2024, 3, 31), "Open", 1, 1),
        (date(2024, 4, 30), "Open", 2, 1),
        (date(2024, 5, 31), "Done", 1, 1),
        (date(2024, 5, 31), "Open", 1, 0),
    ]


def test_attainment_counts_latest_completed_slas_by_sydney_month(spark, tmp_path):
    tasks = deliveries("assignment_group", ("t", 2, "Desk"), ("t", 1, "Old"))
    append_landed_rows(tmp_path, "task_records", tasks)
    sla_records = deliveries(
        "task stage has_breached end_time",
        ("a", 1, "t", "completed", "true", "2024-03-31 13:00:00"),
        ("b", 1, "t", "completed", "true", "2024-04-02 00:00:00"),
        ("b", 2, "t", "completed", "false", "2024-04-02 00:00:00"),
        ("c", 1, "t", "cancelled", "true", "2024-04-02 00:00:00"),
        ("d", 1, "unknown", "completed", "false", "2024-03-31 12:59:59"),
    )
    assert collect_sorted_rows(
        servicedesk.sla_attainment(
            spark, append_landed_rows(tmp_path, "sla_records", sla_records)
        )
    ) == [
        (MARCH, None, None, 1, 0, 100.0),
        (APRIL, "Desk", None, 2, 1, 50.0),
    ]


def test_reassignments_skip_blank_groups_and_count_returns_to_prior_group(
    spark, tmp_path
):
    assignments = [
        ("t", hour, group) for hour, group in enumerate(["A", "", "A", "B", "A", "B"])
    ]
    records = deliveries(
        "assignment_group", *assignments, ("u", 1, "A"), ("u", 2, "C"), ("u", 2, "B")
    )
    reassignments_df = servicedesk.task_reassignments(
        spark, append_landed_rows(tmp_path, "task_records", records)
    )
    assert collect_sorted_rows(reassignments_df) == [
        ("A", "B", 3, 2, 1),
        ("B", "A", 1, 1, 1),
    ]


def test_reopened_task_accrues_work_time_until_run_timestamp(spark, tmp_path):
    task_history = [
        ("t", 1, "1", ""),
        ("t", 2, "2", "kim"),
        ("t", 5, "6", "kim"),
        ("t", 20, "2", ""),
    ]
    append_landed_rows(
        tmp_path, "task_records", deliveries("state assigned_to", *task_history)
    )
    sla_records = deliveries(
        "task has_breached", ("a", 1, "t", "true"), ("b", 1, "t", "")
    )
    fact_df = servicedesk.task_lifecycle_fact(
        spark, append_landed_rows(tmp_path, "sla_records", sla_records)
    )
    milestones = datetime(2024, 5, 9, 2), datetime(2024, 5, 9, 5)
    assert collect_sorted_rows(fact_df) == [
        ("t", "2", None, None, None, *milestones, 1, 3600, 7 * 3600, 0, 2, 1)
    ]


def test_scorecard_pools_samples_and_compares_only_to_previous_month(spark):
    customer_properties = [{"name": "cmdb.customer_code", "value": "C"}]
    device_schema = (
        "device_id int, inherited_properties array<struct<name:string,value:string>>"
    )
    monthly_samples = [
        (1, MARCH, 100, 1),
        (2, MARCH, 300, 99),
        (1, APRIL, 10, 0),
        (1, JUNE, 10, 5),
    ]
    scorecard_df = kpis.build_customer_scorecard(
        create_df(
            spark,
            "device_id int, month_start date, samples int, down_samples int",
            monthly_samples,
        ),
        create_df(
            spark, device_schema, [(1, customer_properties), (2, customer_properties)]
        ),
    )
    assert collect_sorted_rows(scorecard_df) == [
        ("C", MARCH, 2, 75.0, 1, 2, None),
        ("C", APRIL, 1, 100.0, 0, 1, 75.0),
        ("C", JUNE, 1, 50.0, 1, 1, None),
    ]


def test_sample_deduplication_keeps_latest_fetch_even_if_value_is_missing(
    spark, tmp_path
):
    common_fields = {
        "instance_id": 1,
        "datapoints": ["m", "m", None],
        "times": [1, 2, 3],
    }
    fetches = [[["5"], ["7"], ["1"]], [["5.0"], ["No Data"], ["2"]]]
    pages = [
        common_fields | {"page_id": page_id, "cells": cells}
        for page_id, cells in enumerate(fetches)
    ]
    summary_df = network.settle_refetched_samples(
        spark, append_landed_rows(tmp_path, "sample_pages", pages)
    )
    assert collect_sorted_rows(summary_df) == [
        (1, "m", date(1970, 1, 1), 6, 3, 2, 20.0, 7.0)
    ]


def test_service_review_joins_slas_to_tasks_to_devices_and_is_idempotent(
    spark, tmp_path
):
    customer_properties = [{"name": "cmdb.customer_code", "value": "C"}]
    same_name_devices = [
        {"device_id": 1, "inherited_properties": customer_properties},
        {"device_id": 2},
    ]
    append_landed_rows(
        tmp_path,
        "devices",
        [device | {"display_name": "r"} for device in same_name_devices],
    )
    for table_name in ("datasources", "instances", "sample_pages"):
        append_landed_rows(tmp_path, table_name, [])
    append_landed_rows(
        tmp_path,
        "alerts",
        [{"alert_id": 1, "device_id": 1, "ts": datetime(2024, 3, 5)}] * 2,
    )
    late_march = "2024-03-31 23:59:59"
    early_april = "2024-04-01 00:00:00"
    tasks = [
        ("t", 1, "r", "7", late_march, early_april),
        ("u", 1, "R", "6", *[early_april] * 2),
    ]
    append_landed_rows(
        tmp_path,
        "task_records",
        deliveries("cmdb_ci state opened_at closed_at", *tasks),
    )
    breach_flags = {"a": "true", "b": "false", "c": ""}
    sla_rows = [
        (key, 1, "t", "completed", flag, early_april)
        for key, flag in breach_flags.items()
    ]
    landing_path = append_landed_rows(
        tmp_path,
        "sla_records",
        deliveries("task stage has_breached end_time", *sla_rows),
    )
    for _ in range(2):
        review_df = network.customer_service_review(
            spark, landing_path, output=f"{landing_path}/warehouse"
        )
        assert sorted(collect_sorted_rows(review_df.fillna("", "customer_code"))) == [
            ("", APRIL, None, 0, 1, 0, 0, None),
            ("C", MARCH, None, 1, 1, 0, 0, None),
            ("C", APRIL, None, 0, 0, 1, 2, 50.0),
        ]

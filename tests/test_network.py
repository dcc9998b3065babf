from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from opsloom.functions.times import epoch_millis
from opsloom.network import report
from opsloom.plans.network import queries
from tests.support import SimulatedJobFailure, append_landed_rows, collect_sorted_rows

START = datetime(2024, 4, 1)
PORT_METRICS = [
    "InOctets",
    "OutOctets",
    "InUtilizationPercent",
    "OutUtilizationPercent",
]


def make_page(
    instance_id: int, datapoints: list[str], cells: list[list], start=START
) -> dict:
    times = [epoch_millis(start + timedelta(minutes=2 * i)) for i in range(len(cells))]
    ids = {"page_id": epoch_millis(start) + instance_id, "instance_id": instance_id}
    return ids | {"datapoints": datapoints, "times": times[::-1], "cells": cells[::-1]}


@pytest.fixture
def tables(spark, tmp_path):
    """Create landing tables where device 1 has every kind of data and device 2 has none."""
    properties = {
        "system_properties": [{"name": "system.staticgroups", "value": "Network/WAN"}],
        "inherited_properties": [{"name": "cmdb.customer_code", "value": "CUS999"}],
    }
    append_landed_rows(
        tmp_path,
        "devices",
        [{"device_id": n, "name": f"r{n}", **properties} for n in (1, 2)],
    )
    datasource_names = [
        "HostStatus",
        "Ping",
        "snmp64_If-",
        "snmp64_If-",
        "snmp64_If-",
        "snmpIf-",
    ]
    instance_rows = [
        {"instance_id": n, "datasource_id": n, "device_id": 1, "datasource_name": name}
        for n, name in enumerate(datasource_names)
    ]
    append_landed_rows(tmp_path, "datasources", instance_rows)
    append_landed_rows(tmp_path, "instances", instance_rows)
    append_landed_rows(
        tmp_path, "alerts", [{"alert_id": 1, "device_id": 1, "ts": START}] * 2
    )
    idle_seconds = ["10", "360", "900", "359", "No Data", None, "20", "400"]
    traffic = [["1048576", "2097152", "10", "20"], ["1048576", "", "20", "Infinity"]]
    pages = [
        make_page(0, [], [["1", seconds] for seconds in idle_seconds]),
        make_page(
            1,
            ["average", "PingLossPercent"],
            [["10", "0"], ["30", "50"], ["No Data", "100"]],
        ),
        make_page(2, PORT_METRICS, traffic),
        make_page(3, PORT_METRICS[::-1], [["40", "60", "1048576", "2097152"]]),
        make_page(5, PORT_METRICS, [["9", "9", "9", "9"]]),
    ]
    return append_landed_rows(tmp_path, "sample_pages", pages)


def test_report_kpis_match_hand_calculated_values(spark, tables):
    assert collect_sorted_rows(
        queries.monthly_network_report(spark, tables), "report_id", *report.KPI_COLUMNS
    ) == [
        ("01_04_2024_r1", 50.0, 50.0, 20.0, 1.0, 3.0, 4.0, 30.0, 30.0),
        ("01_04_2024_r2", None, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ]
    assert collect_sorted_rows(queries.port_count(spark, tables)) == [
        (1, "snmp64_If-", 3, 1),
        (2, None, 0, 0),
    ]


def test_outage_ends_at_next_up_sample_or_last_down_sample(spark, tables):
    ((entries,),) = collect_sorted_rows(queries.outage_log(spark, tables), "entries")
    assert entries == [
        "04/01/2024 00:02:00 - 04/01/2024 00:06:00 0d 0h 4m 0s",
        "04/01/2024 00:08:00 - 04/01/2024 00:10:00 0d 0h 2m 0s",
        "04/01/2024 00:14:00 - 04/01/2024 00:14:00 0d 0h 0m 0s",
    ]


def test_rerun_updates_only_its_report_month(spark, tables, tmp_path, warehouse):
    april_run_at = datetime(2024, 4, 2)
    may_run_at = datetime(2024, 5, 2)
    for run_at in (april_run_at, may_run_at):
        queries.monthly_network_report(
            spark, tables, output=warehouse.location, run_at=run_at
        )
    append_landed_rows(
        tmp_path,
        "sample_pages",
        [make_page(0, [], [["1", "0"]] * 2, datetime(2024, 4, 30))],
    )
    queries.monthly_network_report(
        spark, tables, output=warehouse.location, run_at=may_run_at
    )
    stored_df = warehouse.table("network_report_cus999").read().filter("name = 'r1'")
    assert collect_sorted_rows(
        stored_df, "report_id", "availability", "data_timestamp"
    ) == [
        ("01_03_2024_r1", None, april_run_at),
        ("01_04_2024_r1", 60.0, may_run_at),
    ]


def test_customer_reports_are_isolated_when_device_names_collide(
    spark, tables, tmp_path, warehouse
):
    def make_device(device_id: int, code: str) -> dict:
        return {
            "device_id": device_id,
            "name": "r1",
            "system_properties": [
                {"name": "system.staticgroups", "value": "Network/WAN"}
            ],
            "inherited_properties": [{"name": "cmdb.customer_code", "value": code}],
        }

    other_codes = ["cus999", "../é" * 80]
    output = warehouse.location
    append_landed_rows(tmp_path, "devices", list(map(make_device, (3, 4), other_codes)))
    expected = {"CUS999": [("r1", 50.0), ("r2", None)]} | dict.fromkeys(
        other_codes, [("r1", None)]
    )
    for code in ("CUS999", "cus999"):
        customer_report_df = queries.monthly_network_report(
            spark, tables, output=output, customer_code=code
        )
        assert (
            collect_sorted_rows(customer_report_df, "name", "availability")
            == expected[code]
        )
    stored_df = warehouse.table("network_report_cus999").read()
    assert collect_sorted_rows(stored_df, "name", "availability") == expected["CUS999"]

    for codes in ((), other_codes):
        reports_df = queries.customer_report_tables(
            spark, tables, output=output, customer_codes=codes
        )
        expected_rows = [
            (code, *row) for code in sorted(codes or expected) for row in expected[code]
        ]
        assert (
            collect_sorted_rows(reports_df, "customer_code", "name", "availability")
            == expected_rows
        )
    commit_dirs = tmp_path.glob("*/customer_report_*/commits")
    assert sorted(
        len(list(commit_dir.glob("*.json"))) for commit_dir in commit_dirs
    ) == [2, 3, 3]


def test_restarted_backfill_skips_completed_months(
    spark, tables, warehouse, stop_before
):
    def run_backfill(run_at: datetime):
        options = {"output": warehouse.location, "run_at": run_at}
        return queries.network_report_backfill(spark, tables, **options)

    stop_before("0002.json")
    with pytest.raises(SimulatedJobFailure):
        run_backfill(START)
    committed_df = warehouse.table("network_figures").read()
    assert collect_sorted_rows(committed_df, "month_start") == [(date(2024, 3, 1),)] * 2
    march_files = set(committed_df.inputFiles())
    resumed_df = run_backfill(START)
    assert march_files < set(resumed_df.inputFiles()) and resumed_df.count() == 6
    rebuilt_df = run_backfill(START + timedelta(days=1))
    assert march_files.isdisjoint(rebuilt_df.inputFiles()) and rebuilt_df.count() == 6


def test_fact_table_rerun_overwrites_day_partitions(spark, tables, warehouse):
    for _ in range(2):
        assert (
            queries.metric_fact_table(spark, tables, output=warehouse.location).count()
            == 15
        )


def test_cursor_chains_of_any_length_are_fully_traversed(spark, tmp_path):
    pages = [
        {
            "page_id": length * 1000 - step,
            "instance_id": length,
            "page_params": str(step or ""),
        }
        | {"next_page_params": str(step + 1) if step + 1 < length else final_cursor}
        for length, final_cursor in {1: None, 16: "7", 17: "lost", 300: ""}.items()
        for step in range(length)
    ]
    chains_df = queries.scan_cursor_pages(
        spark, append_landed_rows(tmp_path, "sample_pages", pages)
    )
    expected = [(1, "complete"), (16, "loop"), (17, "broken"), (300, "complete")]
    assert collect_sorted_rows(chains_df, "pages", "outcome") == expected

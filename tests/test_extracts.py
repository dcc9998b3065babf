from __future__ import annotations

import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from opsloom.operators import flatten
from opsloom.plans.extracts import queries, steps
from opsloom.sinks.snapshots import SnapshotStore
from opsloom.sources.envelopes import scan_json_envelope
from opsloom.sources.landing import read_table
from opsloom.sources.offset_pages import OffsetScans
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    create_df,
    append_landed_rows,
    collect_sorted_rows,
    run_sql,
)

NIGHTLY_RUN_AT = datetime(2024, 1, 15, 13, 30)
SNAPSHOT_PATH = "2024/01/16/20240116_snow_task.json"
PAGE_IDS = count(1)


def scan(
    responses: dict[int, list | int], run_at=NIGHTLY_RUN_AT, scan_id=1, entity="task"
) -> list[dict]:
    """Build a scan's pages (page limit 2) from a mapping of offset to records or HTTP status."""
    common_fields = {
        "feed": "snapshot",
        "entity": entity,
        "run_at": run_at,
        "scan_id": scan_id,
    }
    return [
        {
            **common_fields,
            "page_id": next(PAGE_IDS),
            "page_offset": offset,
            "page_limit": 2,
            "http_status": response if isinstance(response, int) else 200,
            "body": json.dumps({"result": response}),
        }
        for offset, response in responses.items()
    ]


def make_response(scan_id: int, records: list, status: int = 200) -> dict:
    run = {
        "feed": "plain",
        "entity": "network_report",
        "run_at": NIGHTLY_RUN_AT,
        "scan_id": scan_id,
    }
    return run | {
        "page_id": next(PAGE_IDS),
        "http_status": status,
        "body": json.dumps(records),
    }


def export_snapshot(spark, output_dir: Path, pages: list[dict]) -> None:
    data_dir = append_landed_rows(
        output_dir / f"landed-{next(PAGE_IDS)}", "api_pages", pages
    )
    queries.export_entity_snapshot(spark, data_dir, output=str(output_dir))


def read_published_snapshots(output_dir: Path) -> dict[str, list[str]]:
    return {
        str(snapshot.relative_to(output_dir / "snapshots")): sorted(
            line
            for part in snapshot.glob("part-*")
            for line in part.read_text().splitlines()
        )
        for snapshot in output_dir.glob("snapshots/2024/*/*/*.json")
    }


def test_envelope_path_and_record_schema_are_configurable(spark):
    pages_df = create_df(
        spark, "http_status int, body string", [(200, '{"a": {"b": [{"n": 1}, {}]}}')]
    )
    records_df = scan_json_envelope(pages_df, ("a", "b"), "struct<n:int>")
    assert collect_sorted_rows(records_df, "position", "record.n") == [
        (0, 1),
        (1, None),
    ]


def test_incomplete_scans_report_resume_offset_and_return_no_records(spark, tmp_path):
    full_page = [{"id": "a", "size": 1}, {"id": "b"}]
    cases = [
        {0: full_page, 2: 404, 4: full_page},
        {0: full_page, 2: 500, 4: full_page, 6: []},
        {0: full_page, 2: full_page},
        {2: full_page, 4: []},
        {0: full_page, 1: full_page, 2: [], 4: full_page},
        {0: []},
    ]
    pages = [
        page
        for scan_id, case in enumerate(cases)
        for page in scan(case, scan_id=scan_id)
    ]
    scans = OffsetScans(
        read_table(spark, append_landed_rows(tmp_path, "api_pages", pages), "api_pages")
    )
    failures = collect_sorted_rows(scans.failures(), "scan_id", "first_missing_offset")
    assert failures == [(1, 2), (2, 4), (3, 0), (4, None)]
    records_df = scans.records(fields=["id"]).select("scan_id", F.to_json("record"))
    assert collect_sorted_rows(records_df) == [(0, '{"id":"a"}'), (0, '{"id":"b"}')]


def test_flatten_handles_deep_nesting_schema_drift_and_name_collisions(spark):
    nested = "bottom"
    for _ in range(10):
        nested = {"d": nested}
    records = [
        {"a": "text", "a_b": "flat", "list": ""},
        {"a": {"b": 1}, "list": [1, "x"], **nested},
    ]
    records += [{"a": {}, "nothing": {}}, "no object"]
    records_df = create_df(
        spark, "id int, text string", enumerate(map(json.dumps, records))
    )
    records_df = records_df.withColumn("record", F.parse_json("text"))
    flat_df = flatten.flatten_json(records_df, ["id"])
    assert flat_df.columns == ["id", "a", "a_b", "_".join("d" * 10), "list"]
    assert collect_sorted_rows(flat_df) == [
        (0, "text", "flat", None, None),
        (1, None, "1", "bottom", ["1", "x"]),
        (2, None, None, None, None),
        (3, None, None, None, None),
    ]


def test_field_names_may_collide_with_metadata_columns_or_differ_only_in_case(
    spark, tmp_path
):
    record = {
        "position": "boss",
        "page_id": "p",
        "run_at": "r",
        "State": "upper",
        "state": "lower",
    }
    data_dir = append_landed_rows(
        tmp_path, "api_pages", scan({0: [record | {"Number": "n"}]}, entity="incident")
    )
    assert collect_sorted_rows(
        queries.union_pages(spark, data_dir), "position", "state", "number"
    ) == [(0, "lower", None)]
    for _ in range(2):
        flat_df = steps.write_ndjson(
            spark, data_dir, entity="incident", output=str(tmp_path / "out")
        )
        columns = ("position", "position_2", "page_id_2", "run_at", "state", "State_2")
        assert collect_sorted_rows(flat_df, *columns) == [
            (0, "boss", "p", "r", "lower", "upper")
        ]


def test_field_discovery_deduplicates_identical_snapshot_schemas(spark):
    wide_json = json.dumps({f"field{i}": "x" for i in range(101)})
    records_df = spark.range(2000).withColumn("record", F.parse_json(F.lit(wide_json)))
    schemas = flatten.discover_fields(records_df, F.col("id"))
    assert (
        len(schemas) == 2000 and len(schemas[0]) == 101 and schemas[0] is schemas[1999]
    )


def test_long_strings_and_duplicate_keys_parse_regardless_of_session_config(spark):
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    long_body = F.concat(
        F.lit('[{"a": "'), F.repeat(F.lit("x"), F.col("n")), F.lit('"}]')
    )
    body = F.when(F.col("n") > 0, long_body).otherwise('[{"a": "first", "a": "last"}]')
    pages_df = create_df(
        strict_session, "http_status int, n int", [(200, 0), (200, 21_000_000)]
    ).repartition(2)
    records_df = scan_json_envelope(
        pages_df.withColumn("body", body), (), "struct<a:string>"
    )
    lengths_df = records_df.select("outcome", F.length("record.a"))
    assert collect_sorted_rows(lengths_df) == [("ok", 4), ("ok", 21_000_000)]


def test_json_exceeding_variant_limits_raises_instead_of_being_marked_malformed(spark):
    pages_df = create_df(
        spark, "http_status int, body string", [(200, "[" * 1100 + "]" * 1100)]
    )
    with pytest.raises(PySparkException, match="limits for a variant"):
        scan_json_envelope(pages_df, ()).collect()


def test_mirror_evolves_schema_and_soft_deletes_missing_records(
    spark, tmp_path, warehouse
):
    run_times = [NIGHTLY_RUN_AT + timedelta(days=i) for i in range(3)]
    first_batch = [
        {"sys_id": "a", "State": "old"},
        {"sys_id": "b", "deleted_at": "own"},
    ]
    second_batch = [{"sys_id": "a", "state": "new"}, {}]
    complete_scans = scan({0: first_batch, 2: []}), scan(
        {0: second_batch, 2: []}, run_times[1]
    )
    for pages in (*complete_scans, scan({0: [{"sys_id": "c"}]}, run_times[2])):
        data_dir = append_landed_rows(tmp_path, "api_pages", pages)
        mirrored_df = queries.mirror_entity_tables(
            spark, data_dir, output=warehouse.location
        )
    assert collect_sorted_rows(mirrored_df.filter("field_name <> 'sys_id'")) == [
        ("task", "a", "state", "new", run_times[1], None),
        ("task", "b", "deleted_at", "own", run_times[0], run_times[1]),
    ]
    assert collect_sorted_rows(warehouse.table("unkeyed_records").read(), "record") == [
        ("{}",)
    ]
    assert collect_sorted_rows(warehouse.table("failed_scans").read(), "run_at") == [
        (run_times[2],)
    ]


def test_snapshot_lines_have_sorted_keys_and_explicit_nulls(spark, tmp_path):
    records = [
        {"sys_id": "a", "caller": {"value": "u1", "link": ""}, "n": 2},
        {"tags": ["x"]},
    ]
    export_snapshot(spark, tmp_path, scan({0: records, 2: []}))
    assert read_published_snapshots(tmp_path) == {
        SNAPSHOT_PATH: [
            '{"caller_link":null,"caller_value":"u1","n":2,"sys_id":"a","tags":null}',
            '{"caller_link":null,"caller_value":null,"n":null,"sys_id":null,"tags":["x"]}',
        ]
    }


def test_rerun_overwrites_only_days_and_entities_with_complete_scans(spark, tmp_path):
    old = [{"v": "old"}]
    new = [{"v": "new"}]
    next_run_at = NIGHTLY_RUN_AT + timedelta(days=1)
    initial_scans = [
        scan({0: old, 2: []}, entity=entity) for entity in ("task", "asset", "emptied")
    ]
    export_snapshot(
        spark, tmp_path, sum(initial_scans, scan({0: old, 2: []}, next_run_at))
    )
    incomplete_run = scan({0: new, 2: []}, next_run_at) + scan(
        {0: new}, next_run_at, scan_id=2
    )
    export_snapshot(
        spark,
        tmp_path,
        scan({0: new, 2: []}) + scan({0: []}, entity="emptied") + incomplete_run,
    )
    assert read_published_snapshots(tmp_path) == {
        SNAPSHOT_PATH: ['{"v":"new"}'],
        "2024/01/16/20240116_snow_asset.json": ['{"v":"old"}'],
        "2024/01/16/20240116_snow_emptied.json": [],
        "2024/01/17/20240117_snow_task.json": ['{"v":"old"}'],
    }


def test_failure_during_publish_preserves_previous_snapshot(
    spark, tmp_path, stop_before
):
    store = SnapshotStore(spark, str(tmp_path / "snapshots"))
    store.write_daily_snapshot(spark.range(1), "snow", "task", NIGHTLY_RUN_AT)
    stop_before(f"snapshots/{SNAPSHOT_PATH}")
    with pytest.raises(SimulatedJobFailure):
        store.write_daily_snapshot(spark.range(5), "snow", "task", NIGHTLY_RUN_AT)
    assert read_published_snapshots(tmp_path) == {SNAPSHOT_PATH: ['{"id":0}']}

    # A hard-killed job cannot restore the previous snapshot, but readers still find it.
    (tmp_path / "snapshots" / SNAPSHOT_PATH).rename(
        tmp_path / "snapshots/_replaced" / SNAPSHOT_PATH / "1-a"
    )
    snapshot_df = store.read([SNAPSHOT_PATH]).withColumn("record", F.to_json("record"))
    assert collect_sorted_rows(snapshot_df) == [(SNAPSHOT_PATH, '{"id":0}')]


def canonicalize_json(text: str | None) -> str | None:
    return text and json.dumps(json.loads(text, parse_int=float), sort_keys=True)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_report_payloads_round_trip_to_source_json_values(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    payloads_sql = """-- uses: page_records
        SELECT page_id, position, (record -> 'data')::VARCHAR FROM page_records
        WHERE feed = 'plain' AND entity = 'network_report'
    """
    for query, sql in [
        (
            queries.load_network_reports,
            "-- uses: network_reports\nFROM network_reports",
        ),
        (steps.payload_to_json, payloads_sql),
    ]:
        result_sets = (
            collect_sorted_rows(query(spark, data_dir)),
            run_sql(data_dir, sql)[1],
        )
        assert_same_rows(
            *[
                [(*r[:2], canonicalize_json(r[2]), *r[3:]) for r in rows]
                for rows in result_sets
            ]
        )


def test_response_loads_are_atomic_and_idempotent(
    spark, tmp_path, warehouse, stop_before
):
    def load():
        return queries.load_network_reports(
            spark, str(tmp_path), output=warehouse.location
        )

    valid_record = {"id": 1, "name": None, "data": None}
    responses = [
        make_response(1, [valid_record, valid_record]),
        make_response(2, [valid_record, {"id": 2, "name": "no data"}]),
    ]
    responses += [
        make_response(3, [valid_record | {"id": "3"}]),
        make_response(4, [], status=503),
    ]
    append_landed_rows(tmp_path, "api_pages", responses)
    stop_before("_rejects")
    with pytest.raises(SimulatedJobFailure):
        load()
    load()
    append_landed_rows(
        tmp_path, "api_pages", [make_response(4, [valid_record | {"id": 4}])]
    )
    assert collect_sorted_rows(load(), "report_id", "report_data") == [
        (1, "null"),
        (1, "null"),
        (4, "null"),
    ]
    rejects_df = warehouse.table("network_report_export_rejects").read()
    assert collect_sorted_rows(rejects_df, "response_scan_id", "reject_reason") == [
        (2, "missing_field"),
        (3, "not_an_integer"),
        (4, "failed"),
    ]


def test_extreme_numbers_are_stored_verbatim(spark, tmp_path):
    payloads = [
        "1e999",
        "7" * 43,
        '[-1.5E-400,"1e999 \\" 1e999]",{"n":0.' + "3" * 50 + "},2.5]",
    ]
    records = [
        f'{{"id": {n}, "name": 1e999, "data": {data}}}'
        for n, data in enumerate(payloads)
    ]
    pages = [make_response(1, []) | {"body": f"[{', '.join(records)}]"}]
    stored_df = queries.load_network_reports(
        spark, append_landed_rows(tmp_path, "api_pages", pages)
    )
    assert collect_sorted_rows(stored_df.drop("timestamp")) == [
        (n, "1e999", x) for n, x in enumerate(payloads)
    ]


def test_load_preserves_existing_table_schema(spark, tmp_path, warehouse, stop_before):
    def load():
        options = {"output": warehouse.location, "target": "own"}
        return queries.load_sla_records(spark, str(tmp_path), **options)

    schema = "status string, end_time timestamp_ntz, start_time timestamp_ntz, task_id string"
    existing_df = warehouse.save(
        "own", create_df(spark, schema, [("old", None, None, "t0")])
    )
    valid_record = {
        "task_id": "t1",
        "start_time": str(NIGHTLY_RUN_AT),
        "end_time": "",
        "status": "",
    }
    responses = [
        make_response(1, [valid_record]),
        make_response(2, [valid_record, valid_record | {"end_time": "soon"}]),
    ]
    append_landed_rows(
        tmp_path, "api_pages", [page | {"entity": "sla"} for page in responses]
    )
    stop_before("own/commits")
    with pytest.raises(SimulatedJobFailure):
        load()
    for stored_df in (load(), load()):
        assert stored_df.schema == existing_df.schema
        assert collect_sorted_rows(stored_df) == [
            ("", None, NIGHTLY_RUN_AT, "t1"),
            ("old", None, None, "t0"),
        ]
    assert collect_sorted_rows(
        warehouse.table("own_rejects").read(), "reject_reason"
    ) == [("wrong_type",)]


def test_jdbc_load_appends_only_new_responses(spark, tmp_path):
    """Spark's JDBC calls are redirected to a Parquet directory, so no database is needed."""
    mock_db_path = str(tmp_path / "database")
    options = {"jdbc_url": "jdbc:example", "output": str(tmp_path / "warehouse")}

    def mock_jdbc_write(writer, url, table, mode, properties):
        assert (url, table) == ("jdbc:example", "network_report_export")
        writer.parquet(mock_db_path, mode)

    def mock_jdbc_read(reader, url, table, properties):
        return reader.parquet(mock_db_path)

    with (
        mock.patch.object(DataFrameWriter, "jdbc", mock_jdbc_write),
        mock.patch.object(DataFrameReader, "jdbc", mock_jdbc_read),
    ):
        for i in (1, 2):
            append_landed_rows(
                tmp_path,
                "api_pages",
                [make_response(i, [{"id": i, "name": "", "data": 1}])],
            )
            stored_df = queries.load_network_reports(spark, str(tmp_path), **options)
    assert collect_sorted_rows(stored_df, "report_id") == [(1,), (2,)]

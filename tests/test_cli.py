from __future__ import annotations

from datetime import datetime

import pytest

from opsloom import cli
from opsloom.extracts.plain_loads import Mapped
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_job_parameters_are_parsed_as_typed_options():
    command_line = (
        "monthly_network_report in --groups a b --run-at 2024-06-01T08:00+10:00"
    )
    options = cli.build_parser().parse_args(command_line.split())
    assert (options.groups, options.run_at) == (["a", "b"], datetime(2024, 5, 31, 22))


def test_warehouse_query_reads_job_output(spark, sample_tables, tmp_path, capsys):
    common_args = [sample_tables, "--output", str(tmp_path / "warehouse")]
    cli.main(["account_dimension", *common_args, "--run-at", "2024-06-01"])
    assert "gl_account_no" in capsys.readouterr().out
    sql = "SELECT DISTINCT dw_insert_timestamp FROM account"
    result_path = str(tmp_path / "result")
    cli.main(["warehouse_query", *common_args, "--sql", sql, "--save", result_path])
    assert collect_sorted_rows(spark.read.parquet(result_path)) == [
        (datetime(2024, 6, 1),)
    ]


def test_options_override_individual_entity_settings(spark, sample_tables, tmp_path):
    options = "--dry-run --look-back 0.5 --fields number --time-fields opened_at --zone UTC --save"
    cli.main(["sync_tasks", sample_tables, *options.split(), str(tmp_path / "result")])
    synced_df = spark.read.parquet(str(tmp_path / "result"))
    assert synced_df.columns == [
        "number_value",
        "number_display_value",
        "opened_at_value",
        "opened_at_display_value",
        "opened_at_aest",
        "sys_id",
        "data_timestamp",
    ]
    assert synced_df.filter("string(opened_at_aest) <> opened_at_value").isEmpty()


def test_field_mappings_are_validated_at_parse_time():
    parser = cli.build_parser()
    options = parser.parse_args("load_task_records in --mapping a:b c:d:json".split())
    assert options.mapping == [Mapped("a", "b"), Mapped("c", "d", "json")]
    with pytest.raises(SystemExit):
        parser.parse_args("load_task_records in --mapping a:b:float".split())


def test_write_job_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["sync_tasks", "in"])
    assert "needs --output" in capsys.readouterr().err


def test_compaction_runs_as_standalone_job(spark, warehouse):
    warehouse.save("numbers", spark.range(8))
    warehouse.table("numbers").append(spark.range(8))
    cli.main(["compact", warehouse.location])
    compacted_df = warehouse.table("numbers").read()
    assert (compacted_df.count(), len(compacted_df.inputFiles())) == (16, 1)

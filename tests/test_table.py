from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsloom.sinks import merging
from opsloom.sinks.definition import TableDefinition, define_table
from opsloom.sinks.table import LoadId, Table
from tests.support import SimulatedJobFailure, create_df, collect_sorted_rows

TABLE_SCHEMA = "key string, version int"


@pytest.fixture
def table(spark, warehouse):
    seeded_table = warehouse.table("t").create(
        TableDefinition(StructType.fromDDL(TABLE_SCHEMA), ["key"])
    )
    seeded_table.append(create_df(spark, TABLE_SCHEMA, [("a", 1)]))
    return seeded_table


def test_column_types_are_derived_from_source_type_and_role(spark):
    source_ddl = "k string, n int, big bigint, day timestamp_ntz, l int, m int, flag boolean, t string"
    definition = define_table(
        StructType.fromDDL(source_ddl),
        ["k", "n", "big", "day"],
        ["l", "flag"],
        ["day", "t"],
    )
    assert definition.schema == StructType.fromDDL(
        "k string, n double, big string, day date, l double, m int, flag string, t string, "
        "data_timestamp timestamp_ntz"
    )
    assert definition.limits == {"k": 190, "big": 120, "flag": 190}


def test_define_table_rejects_partial_column_names(spark):
    with pytest.raises(ValueError, match="ke"):
        define_table(StructType.fromDDL(TABLE_SCHEMA), ["ke"])


def test_create_is_noop_when_table_exists(table):
    table.create(TableDefinition(StructType.fromDDL("other int")))
    assert table.definition.keys == ["key"]
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_reading_a_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("absent").read()


def test_failure_before_commit_leaves_table_unchanged(spark, table, stop_before):
    stop_before("commits")
    with pytest.raises(SimulatedJobFailure):
        table.overwrite(create_df(spark, TABLE_SCHEMA, [("b", 2)]))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert len(table.unused_files()) == 1


def test_append_is_atomic_on_task_failure(spark, table):
    failing_version_col = F.when(F.col("id") < 7, 1).otherwise(F.raise_error("lost"))
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        table.append(spark.range(0, 8, 1, 8).withColumn("version", failing_version_col))
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_write_conflict_raises_and_preserves_concurrent_commit(
    spark, table, monkeypatch
):
    def write_after_concurrent_append(*args):
        monkeypatch.undo()
        table.append(create_df(spark, TABLE_SCHEMA, [("b", 2)]))
        return Table._write(*args)

    monkeypatch.setattr(Table, "_write", write_after_concurrent_append)
    with pytest.raises(FileExistsError):
        table.merge(create_df(spark, TABLE_SCHEMA, [("a", 9)]))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_append_skips_duplicate_and_stale_load_ids(spark, table):
    for load_number in (1, 1, 0, 2):
        table.append(
            create_df(spark, TABLE_SCHEMA, [("b", load_number)]),
            LoadId("feed", load_number),
        )
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1), ("b", 2)]


def test_upsert_keeps_latest_rows_without_rewriting_existing_files(spark, table):
    table.append(
        create_df(spark, TABLE_SCHEMA, [("b", 5), ("c", 5), (None, 5)]).coalesce(1)
    )
    before_df = table.read()
    merging.upsert_if_newer(
        table,
        create_df(spark, TABLE_SCHEMA, [("b", 4), (None, 6), ("d", 2)]),
        ["version"],
    )
    assert collect_sorted_rows(table.read()) == [
        (None, 6),
        ("a", 1),
        ("b", 5),
        ("c", 5),
        ("d", 2),
    ]
    assert set(before_df.inputFiles()) < set(table.read().inputFiles())
    assert len(collect_sorted_rows(before_df)) == 4


def test_upsert_bytes_written_scale_with_batch_size(spark, table, warehouse):
    def get_stored_bytes() -> int:
        return sum(
            file.stat().st_size for file in Path(warehouse.location).rglob("*.parquet")
        )

    base_df = spark.range(200_000).select(
        F.md5(F.col("id").cast("string")).alias("key"), "id"
    )
    table.append(base_df.withColumn("version", F.lit(1)))
    bytes_before = get_stored_bytes()
    batch_df = base_df.filter("id % 1000 = 0").withColumn("version", F.lit(2))
    merging.upsert_if_newer(table, batch_df, ["version"])
    assert get_stored_bytes() - bytes_before < 0.01 * bytes_before
    assert collect_sorted_rows(table.read().groupBy("version").count()) == [
        (1, 199_801),
        (2, 200),
    ]


def test_deleted_keys_can_be_reinserted_and_compaction_preserves_rows(spark, table):
    table.merge(create_df(spark, TABLE_SCHEMA, [("b", 1), ("c", 1)]))
    table.merge(create_df(spark, TABLE_SCHEMA, [("b", 2)]), deleted=table.read())
    assert collect_sorted_rows(table.read()) == [("b", 2)]
    merging.append_unseen(table, create_df(spark, TABLE_SCHEMA, [("a", 3), ("b", 3)]))
    for _ in range(2):
        assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 2)]
        table.compact()
    assert len(table.read().inputFiles()) == 1


def test_compaction_skips_partitions_written_only_once(spark, warehouse):
    initial_df = create_df(
        spark, "day date, n int", [(date(2024, 4, day), 1) for day in (1, 2, 3)]
    )
    table = warehouse.table("t").create(
        TableDefinition(initial_df.schema, ["day"], partition="day")
    )
    table.merge(initial_df)
    updates_df = initial_df.filter("day(day) = 2").withColumn("n", F.lit(2))
    table.merge(updates_df, deleted=initial_df.filter("day(day) = 3"))
    files_before = set(table.read().inputFiles())
    table.compact()
    assert collect_sorted_rows(table.read(), "day", "n") == [
        (date(2024, 4, 1), 1),
        (date(2024, 4, 2), 2),
    ]
    (unchanged_file,) = files_before & set(table.read().inputFiles())
    assert "2024-04-01" in unchanged_file


def test_new_columns_are_null_in_existing_rows(spark, table):
    evolved_df = create_df(spark, "KEY string, `a.b (c)` string", [("b", "x")])
    table.add_columns(evolved_df.schema).append(evolved_df)
    assert collect_sorted_rows(table.read()) == [("a", 1, None), ("b", None, "x")]


def test_only_the_written_and_cleared_partitions_are_replaced(spark, tmp_path):
    days = [date(2024, 4, day) for day in (1, 2, 3)]
    initial_df = create_df(spark, "day date, n int", [(day, 1) for day in days])
    table = Table(spark, str(tmp_path / "odd [name] 100%"))
    table.create(
        TableDefinition(initial_df.schema, partition="day")
    ).replace_partitions(initial_df)
    table.replace_partitions(
        create_df(spark, "day date, n int", [(days[1], 2)]), cleared=days[2:]
    )
    assert collect_sorted_rows(table.read()) == [(days[0], 1), (days[1], 2)]

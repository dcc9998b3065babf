from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader
from pyspark.sql.types import StructType

from opsloom.plans.loading import queries, steps
from opsloom.sinks import loading
from opsloom.sinks.definition import define_table
from opsloom.sinks.quarantine import get_quarantine_table
from opsloom.sources.sql import query_tables
from tests.support import SimulatedJobFailure, create_df, collect_sorted_rows

EARLIER = datetime(2024, 4, 1)
NOW = datetime(2024, 5, 1)
BATCH_SCHEMA = "seq int, key string, amount string"
RESULT_COLUMNS = ("key", "amount", "data_timestamp")


@pytest.fixture
def table(spark, warehouse):
    schema = StructType.fromDDL("seq int, key string, amount double, note string")
    target_table = warehouse.table("t").create(define_table(schema, ["key"]))
    seed_df = create_df(
        spark,
        f"{BATCH_SCHEMA}, note string",
        [(1, "a", "1", "kept"), (2, "b", "2", "kept")],
    )
    target_table.append(loading.with_load_timestamp(seed_df, EARLIER))
    return target_table


@pytest.fixture
def batch(spark):
    return create_df(spark, BATCH_SCHEMA, [(10, "c", "4"), (3, "b", ""), (9, "c", "3")])


def test_append_keeps_all_rows_and_skips_excluded_columns(table, batch):
    loading.append_report(
        table, batch.select("amount", "key", "seq"), NOW, exclude=["SEQ"]
    )
    assert collect_sorted_rows(table.read().filter("seq IS NULL"), *RESULT_COLUMNS) == [
        ("b", None, NOW),
        ("c", 3.0, NOW),
        ("c", 4.0, NOW),
    ]


def test_insert_keeps_first_row_per_new_key_when_retried_after_failure(
    table, batch, stop_before
):
    stop_before("t_rejects")
    with pytest.raises(SimulatedJobFailure):
        loading.insert_new_keys(table, batch, ["seq"], NOW)
    for _ in range(2):
        loading.insert_new_keys(table, batch, ["seq"], NOW)
    assert collect_sorted_rows(table.read(), *RESULT_COLUMNS) == [
        ("a", 1.0, EARLIER),
        ("b", 2.0, EARLIER),
        ("c", 3.0, NOW),
    ]
    assert collect_sorted_rows(
        get_quarantine_table(table).read(), "seq", "reject_reason"
    ) == [
        (3, "duplicate_key"),
        (10, "duplicate_key"),
    ]


def test_update_writes_nulls_and_preserves_other_columns_and_keys(table, batch):
    loading.update_by_key(table, batch, ["seq"], NOW)
    assert collect_sorted_rows(table.read(), *RESULT_COLUMNS, "note") == [
        ("a", 1.0, EARLIER, "kept"),
        ("b", None, NOW, "kept"),
    ]


def test_upsert_replaces_whole_rows_and_is_idempotent(table, batch):
    for _ in range(2):
        loading.upsert(table, batch, ["seq"], NOW)
        assert collect_sorted_rows(table.read(), *RESULT_COLUMNS, "note") == [
            ("a", 1.0, EARLIER, "kept"),
            ("b", None, NOW, None),
            ("c", 4.0, NOW, None),
        ]


def test_invalid_row_is_quarantined_once_without_blocking_later_rows(spark, table):
    rows = [(3, "k" * 191, "n/a"), (4, "", "1"), (5, "d", "Infinity")]
    rows += [(6, "d", "0"), (7, "k" * 190, "")]
    loading.insert_new_keys(table, create_df(spark, BATCH_SCHEMA, rows), ["seq"], NOW)
    assert collect_sorted_rows(table.read(), "seq") == [(1,), (2,), (6,), (7,)]
    assert collect_sorted_rows(
        get_quarantine_table(table).read(), "seq", "amount", "reject_reason"
    ) == [
        (3, "n/a", "truncation"),
        (4, "1", "other"),
        (5, "Infinity", "other"),
    ]


def test_batch_with_incompatible_schema_raises(table, batch):
    with pytest.raises(ValueError, match="amonut"):
        loading.upsert(table, batch.withColumnRenamed("amount", "amonut"), ["seq"], NOW)
    with pytest.raises(ValueError, match="key columns"):
        loading.upsert(table, batch.drop("key"), ["seq"], NOW)
    with pytest.raises(ValueError, match="5 columns"):
        loading.insert_select(table, batch)


def test_query_tables_runs_sql_without_leaking_temp_views(spark, batch):
    sql = "WITH c AS (SELECT * FROM batch WHERE key = 'c') SELECT count(*), '{x}' FROM c -- note\n;"
    assert collect_sorted_rows(query_tables(spark, sql, {"batch": batch})) == [
        (2, "{x}")
    ]
    assert not spark.catalog.tableExists("batch")
    with pytest.raises(AnalysisException):
        query_tables(spark, "SELECT * FROM absent", {"batch": batch})


def test_out_of_order_run_is_loaded_and_retries_are_idempotent(
    spark, awkward_tables, warehouse
):
    def load_and_count(run_at: datetime) -> int:
        options = {"output": warehouse.location, "run_at": run_at}
        return steps.create_table_from_report(spark, awkward_tables, **options).count()

    rows_per_run = load_and_count(NOW)
    assert (
        rows_per_run
        and [load_and_count(EARLIER), load_and_count(EARLIER), load_and_count(NOW)]
        == [2 * rows_per_run] * 3
    )


def test_composite_key_upsert_reports_same_actions_on_rerun(
    spark, sample_tables, warehouse
):
    first_run, second_run = (
        collect_sorted_rows(
            queries.upsert_composite_key(
                spark, sample_tables, output=warehouse.location
            )
        )
        for _ in range(2)
    )
    assert first_run == second_run and "inserted" in {row[-1] for row in second_run}


@pytest.mark.parametrize(("size", "bounds"), [(50, ["0", "49"]), (0, [None, None])])
def test_jdbc_read_is_partitioned_by_column_range(spark, monkeypatch, size, bounds):
    """JDBC reads are stubbed with Spark SQL, so no database is needed."""
    captured_properties = []

    def fake_jdbc(reader, url, table, properties):
        captured_properties.append(dict(properties))
        return spark.sql(f"SELECT * FROM {table}")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    options = {"jdbc_url": "jdbc:example", "split_by": "id", "connections": 3}
    result_df = queries.warehouse_query(
        spark, "", sql=f"SELECT id FROM range({size});", **options
    )
    assert result_df.count() == size
    assert [
        captured_properties[-1].get(name) for name in ("lowerBound", "upperBound")
    ] == bounds
    assert captured_properties[-1].get("numPartitions") == ("3" if size else None)

"""Test helpers for creating a Spark session, loading sample tables and comparing with DuckDB."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opsloom.plans.catalog import prepend_sql_dependencies
from opsloom.session import build_session
from opsloom.sources.landing import SCHEMAS


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def create_local_session() -> SparkSession:
    """Create a local session whose time zone deliberately has a DST gap in the sample period."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("opsloom-tests", "local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_query_plan(rows: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    sql_utils = rows.sparkSession.sparkContext._jvm.PythonSQLUtils
    return sql_utils.explainString(rows._jdf.queryExecution(), "formatted")


def shuffled_rows(rows: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return count_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_shuffle_records(node.plan())
        child_total = sum(
            count_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        if node_type == "ShuffleExchangeExec":
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    rows.collect()
    return count_shuffle_records(rows._jdf.queryExecution().executedPlan())


@contextmanager
def watching_writes(inspect: Callable[[str], None]) -> Iterator[None]:
    """Call `inspect` with the query plan of each Parquet or text write within the context."""

    def wrap_write(write: Callable) -> Callable:
        def inspect_and_write(writer: DataFrameWriter, *args, **options) -> None:
            inspect(get_query_plan(writer._df))
            write(writer, *args, **options)

        return inspect_and_write

    patched_methods = {
        name: wrap_write(getattr(DataFrameWriter, name)) for name in ("parquet", "text")
    }
    with mock.patch.multiple(DataFrameWriter, **patched_methods):
        yield


def append_landed_rows(data_dir: Path, table_name: str, rows: list[dict]) -> str:
    """Append `rows` to a landing table as one new file. Omitted columns are null."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )
    # Write to a temporary name, then rename, so a running stream never reads a partial file.
    pq.write_table(table, table_dir / "_landing")
    (table_dir / "_landing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )
    return str(data_dir)


def read_landed_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the landing tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table_name} AS FROM '{file_pattern}'")
        result = connection.sql(prepend_sql_dependencies(sql))
        return list(result.columns), result.fetchall()


def collect_sorted_rows(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(_collect_tuples(rows.select(*columns) if columns else rows))


def _collect_tuples(rows: DataFrame) -> Iterable[tuple]:
    return zip(*[column.to_pylist() for column in rows.toArrow().columns])


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Doubles are the last sort keys, as their rounding may differ."""
    rows = list(rows)
    if not rows:
        return rows
    columns = [pa.array(values) for values in zip(*rows, strict=True)]
    columns.sort(key=lambda column: pa.types.is_floating(column.type))
    key_columns = {
        str(index): (
            [*map(repr, column.to_pylist())]
            if pa.types.is_nested(column.type)
            else column
        )
        for index, column in enumerate(columns)
    }
    sort_keys = [(name, "ascending") for name in key_columns]
    sorted_indices = pc.sort_indices(
        pa.table(key_columns), sort_keys, null_placement="at_start"
    )
    return [rows[index] for index in sorted_indices.to_pylist()]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def assert_matches_sql(rows: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert rows.columns == columns, f"{rows.columns} != {columns}"
    assert_same_rows(_collect_tuples(rows), expected)

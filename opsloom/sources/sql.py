"""Run user-supplied SQL. A failed query raises an error instead of returning an empty result."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from opsloom.functions.columns import quoted

DEFAULT_CONNECTIONS = 8


def query_tables(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a Spark SQL query that can reference the DataFrames in `tables` by name.

    The names are bound as CTEs scoped to this query, so no session views are added or
    replaced.
    """
    query = sql.strip().rstrip(";")
    if not tables:
        return spark.sql(query)
    placeholders = {f"table_{index}": df for index, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"{_escape_braces(quoted(name))} AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, placeholders)
    )
    return spark.sql(f"WITH {ctes} (\n{_escape_braces(query)}\n)", **placeholders)


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")


def query_database(
    spark: SparkSession,
    sql: str,
    url: str,
    partition_column: str | None = None,
    max_connections: int = DEFAULT_CONNECTIONS,
    **options: str,
) -> DataFrame:
    """Push a query down to a SQL database. `options` are Spark's JDBC options.

    If `partition_column` names an integer or date column of the result, the read is partitioned by
    its range over up to `max_connections` parallel connections. Nulls go to the first partition.
    """
    subquery = f"({sql.strip().rstrip(';')}\n) pushed_query"
    if partition_column:
        bounds_query = f"(SELECT min({partition_column}) AS low, max({partition_column}) AS high FROM {subquery}) extent"
        low, high = spark.read.jdbc(url, bounds_query, properties=options).first()
        if low is not None:
            bounds = {"lowerBound": str(low), "upperBound": str(high)}
            options |= {
                "partitionColumn": partition_column,
                "numPartitions": str(max_connections),
                **bounds,
            }
    return spark.read.jdbc(url, subquery, properties=options)

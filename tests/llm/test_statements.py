from __future__ import annotations

import duckdb
import pytest

from opsloom.llm import queries, statements
from tests.llm.corpora import assert_rows_equal

SQL_BY_QUERY = {
    queries.best_matches: statements.BEST_MATCHES_SQL,
    queries.near_duplicates: statements.NEAR_DUPLICATES_SQL,
    queries.repeated_passages: statements.REPEATED_PASSAGES_SQL,
}


@pytest.mark.parametrize("report", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_tables, report):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_tables}/{name}.parquet'"
            )
        expected = connection.sql(SQL_BY_QUERY[report])
        actual_df = report(spark, sample_tables)
        assert actual_df.dtypes == [
            (
                name,
                str(dtype)
                .lower()
                .replace("integer", "int")
                .replace("varchar", "string"),
            )
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_rows_equal(actual_df, expected.fetchall())

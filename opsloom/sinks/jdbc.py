"""JDBC sink for append-only loads into a SQL database table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from opsloom.sinks.definition import TableDefinition


@dataclass(frozen=True)
class JdbcTable:
    """The subset of the `Table` interface needed for appends. `options` are Spark JDBC options.

    Spark commits each partition in its own transaction, so an append is atomic only per
    partition. Set `partitionColumn` and its bounds to read a large table in parallel.
    """

    spark: SparkSession
    url: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def create(self, definition: TableDefinition) -> JdbcTable:
        """Create an empty table if it does not already exist."""
        self._write(self.spark.createDataFrame([], definition.schema), "ignore")
        return self

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return self.spark.read.jdbc(self.url, self.name, properties=dict(self.options))

    def append(self, df: DataFrame) -> None:
        """Insert `df` in batches, matching columns by name."""
        self._write(df, "append")

    def _write(self, df: DataFrame, mode: str) -> None:
        df.write.jdbc(self.url, self.name, mode, dict(self.options))

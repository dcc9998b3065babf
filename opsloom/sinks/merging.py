"""Idempotent merges of validated rows into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsloom.functions.columns import named, quoted
from opsloom.operators.joins import null_safe_semi_join, null_safe_anti_join
from opsloom.operators.projection import conform_to_schema, union_by_name
from opsloom.operators.versions import last_per_key
from opsloom.session import stage
from opsloom.sinks.table import Table


def read_matching_rows(
    table: Table, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the table rows that match `batch` on `keys`, a subset of the table's key columns.

    If `keys` includes the partition column, only the batch's date partitions are read. The table
    is not shuffled when the batch is known to be small.
    """
    partition = table.definition.partition
    partition_filter = F.lit(True)
    if partition in keys and table.has_data():
        days = [day for (day,) in batch.select(quoted(partition)).distinct().collect()]
        partition_filter = named(partition).isin(days)
    return table.read(
        lambda df: null_safe_semi_join(df.filter(partition_filter), batch, keys)
    )


def unseen(table: Table, df: DataFrame) -> DataFrame:
    """Return the rows of `df` whose key is not yet in the table, using null-safe equality."""
    keys = table.definition.keys
    return null_safe_anti_join(df, read_matching_rows(table, df, keys), keys)


def append_unseen(table: Table, df: DataFrame) -> None:
    """Append the rows whose key is not yet in the table. `df` must have one row per key."""
    table.append(unseen(table, df))


def upsert_if_newer(table: Table, df: DataFrame, order_by: Sequence[str]) -> None:
    """Upsert rows that are new, or newer by `order_by`. `df` must have one row per key.

    The `order_by` columns are stored with the rows, so batches can be replayed or arrive out of order.
    """
    keys = table.definition.keys
    if table.has_data():
        batch = stage(conform_to_schema(df, table.definition.schema))
        existing = read_matching_rows(table, batch, keys).select(
            *map(quoted, {*keys, *order_by})
        )
        combined = union_by_name(batch, existing.withColumn("_stored", F.lit(True)))
        df = last_per_key(combined, keys, [*order_by, "_stored"]).filter(
            "_stored IS NULL"
        )
    table.merge(df)

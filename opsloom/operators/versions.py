"""Deduplication and version selection by key.

Each input partition contributes at most one row per key to a shuffle by key, regardless of how
many versions that key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsloom.functions.columns import deduplicate_column_names, quoted


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`, with nulls sorting lowest."""
    return _top_per_key(rows, keys, [F.desc(quoted(name)) for name in order])


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order`, with nulls sorting lowest."""
    return _top_per_key(rows, keys, [F.asc(quoted(name)) for name in order])


def _top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    # Spark applies this filter within each partition before the shuffle, like a partial aggregate,
    # and on wide rows it is twice as fast as `max_by`.
    row_num = F.row_number().over(
        Window.partitionBy(*map(quoted, keys)).orderBy(*order)
    )
    (row_num_col,) = deduplicate_column_names(["_place"], rows.columns)
    return (
        rows.withColumn(row_num_col, row_num)
        .filter(F.col(row_num_col) == 1)
        .drop(row_num_col)
    )


def get_max_per_key(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the per-key maximum of each of `columns` independently, ignoring nulls."""
    max_aggs = [F.max(quoted(name)).alias(name) for name in columns]
    return rows.groupBy(*map(quoted, keys)).agg(*max_aggs)


def filter_rows_at_max(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_df: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct rows that match their key's maximum in every one of `columns`.

    Ties are kept. A key whose maximums are on different rows returns none, and nulls never match.
    """
    if max_df is None:
        max_df = get_max_per_key(rows, keys, columns)
    # Deduplicate before the join, which would otherwise send all copies of a row to one task.
    matched = rows.distinct().join(max_df, [*keys, *columns], "left_semi")
    return matched.selectExpr(*map(quoted, rows.columns))

"""Equi-joins that handle key skew on one side."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsloom.functions.columns import all_of, named
from opsloom.session import stage_with_metrics

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_VALUE = 16


class SizeAwareJoinSide:
    """A flat, narrow join input, materialized once and broadcast if it is small enough.

    Spark cannot reliably estimate the size of a joined or aggregated input, and by the time runtime
    statistics are available, it has already shuffled the large side.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        string_cols = [
            named(name) for name, data_type in rows.dtypes if data_type == "string"
        ]
        row_bytes = F.octet_length(
            F.concat_ws("", *string_cols)
        ) + _BYTES_PER_VALUE * len(rows.columns)
        self.rows, metrics = stage_with_metrics(rows, bytes=F.sum(row_bytes))
        self.key = key
        self.is_small = (metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES

    def join_to(
        self,
        large_df: DataFrame,
        how: str = "inner",
        shrink: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Join `large_df` to this side, applying `shrink` after a broadcast join or pre-shuffle."""
        if self.is_small:
            return shrink(large_df.join(F.broadcast(self.rows), self.key, how))
        return shrink(large_df).join(self.rows, self.key, how)

    def thin_out(self, large_df: DataFrame) -> DataFrame:
        """Pre-filter `large_df` with a semi join, but only if this side can be broadcast."""
        return self.join_to(large_df, "left_semi") if self.is_small else large_df


def lookup(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join `rows` to `other` on `keys` so that adaptive query execution can split skewed keys.

    Spark splits a skewed join only if both sides come directly from a shuffle, which is not true of
    a side just aggregated by the join key. Null-safe equality needs a different partitioning from
    that aggregate, which forces the shuffle. Null keys match only if `match_nulls` is set.
    """
    if not match_nulls:
        other = other.filter(all_of(named(key).isNotNull() for key in keys))
    aliases = {key: f"_other_key_{index}" for index, key in enumerate(keys)}
    condition = all_of(
        named(key).eqNullSafe(named(alias)) for key, alias in aliases.items()
    )
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def left_join_skewed(
    rows: DataFrame, skewed_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to a possibly skewed right side, which Spark can split only in an inner join."""
    unmatched = rows.join(skewed_df.select(*keys).distinct(), list(keys), "left_anti")
    return rows.join(skewed_df, list(keys)).unionByName(
        unmatched, allowMissingColumns=True
    )


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose `keys` have a match in `other`, using null-safe equality."""
    return lookup(
        rows, other.select(*map(named, keys)), keys, "left_semi", match_nulls=True
    )


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose `keys` have no match in `other`, using null-safe equality."""
    return lookup(
        rows, other.select(*map(named, keys)), keys, "left_anti", match_nulls=True
    )

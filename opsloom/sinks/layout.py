"""Clustering and Bloom filters for data skipping, in place of secondary indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsloom.functions.columns import named, quoted
from opsloom.sinks.definition import TableDefinition

# String prefix lengths to cluster by. For a timestamp, these give the month and then the day.
_GRAINS = (7, 10)


def cluster_for_lookups(df: DataFrame, definition: TableDefinition) -> DataFrame:
    """Cluster rows so that each file covers a narrow range of every lookup column.

    A plain sort clusters only its first column, and one blank or invalid value per file makes the
    min/max statistics of the others useless. Rows are therefore sorted by a short prefix of every
    lookup column, then by a longer one, and finally by key, which spreads skewed values across files.
    """
    lookup_strings = [
        F.coalesce(named(name).cast("string"), F.lit("")) for name in definition.lookups
    ]
    prefixes = [
        F.rpad(column, length, " ") for length in _GRAINS for column in lookup_strings
    ]
    sort_columns = ["_cluster", *map(quoted, [*definition.lookups, *definition.keys])]
    clustered = df.withColumn("_cluster", F.concat(*prefixes))
    return (
        clustered.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .drop("_cluster")
    )


def bloom_filter_options(definition: TableDefinition) -> dict[str, bool]:
    """Return Parquet Bloom filter writer options that let point lookups skip row groups."""
    column_options = {
        f"parquet.bloom.filter.enabled#{name}": True for name in definition.lookups
    }
    return column_options | {"parquet.bloom.filter.adaptive.enabled": True}

"""Incrementally maintain the current versions of each key from a stream of staging rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from opsloom.finance.staging import VERSION_TIMESTAMP_COLUMNS, parse_version_timestamps
from opsloom.operators.versions import get_max_per_key, filter_rows_at_max
from opsloom.session import cached, stage
from opsloom.sinks.definition import TableDefinition
from opsloom.sinks.merging import read_matching_rows
from opsloom.sinks.table import LoadId, Table
from opsloom.streaming.runner import start


def stream_current_versions(
    staging_df: DataFrame,
    key: str,
    attributes: Sequence[str],
    table: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the distinct `attributes` of versions with both the latest change and load time.

    Each key's two maximum timestamps are stored in `<table>_maxima`. They never decrease, so a
    version older than either is permanently deleted, and replaying a batch is idempotent.
    """
    keys = ["company", key]
    versions = parse_version_timestamps(staging_df, key).select(
        *keys, *attributes, *VERSION_TIMESTAMP_COLUMNS
    )
    table.create(TableDefinition(versions.schema, [*keys, *attributes]))
    maxima_table = table.companion("maxima")
    maxima_table.create(TableDefinition(versions.drop(*attributes).schema, keys))

    def merge_batch(batch_df: DataFrame, _: LoadId) -> None:
        with cached(batch_df.distinct()) as new_versions:
            timestamps = read_matching_rows(maxima_table, new_versions, keys).union(
                new_versions.drop(*attributes)
            )
            max_timestamps = stage(
                get_max_per_key(timestamps, keys, VERSION_TIMESTAMP_COLUMNS)
            )
            maxima_table.merge(max_timestamps)
            existing_versions = read_matching_rows(table, max_timestamps, keys)
            current_versions = filter_rows_at_max(
                existing_versions.union(new_versions),
                keys,
                VERSION_TIMESTAMP_COLUMNS,
                max_timestamps,
            )
            table.merge(current_versions, deleted=existing_versions)

    return start(versions, table, merge_batch, interval)

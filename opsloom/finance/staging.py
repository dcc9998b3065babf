"""Append-only staging tables that store multiple versions per company and key.

Each version has a source-system change time and a pipeline load time. Versions are selected by one
of two rules. Dimensions use the *current* versions, which have the maximum of both timestamps, so
reloading an old version leaves a key with no current version. The *latest* version is selected by
sorting on change time first, so every key has exactly one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsloom.functions import times
from opsloom.functions.text import fill_not_available
from opsloom.operators.versions import last_per_key, filter_rows_at_max
from opsloom.sinks.definition import TableDefinition
from opsloom.sinks.loading import with_load_timestamp, insert_select
from opsloom.sinks.table import LoadId, Table

VERSION_TIMESTAMP_COLUMNS = ("changed_at", "loaded_at")
INSERT_TIMESTAMP_COLUMN = "dw_insert_timestamp"

# Sentinel change time used in dimensions for keys with no current version.
NEVER_MODIFIED = datetime(9999, 1, 1)


def parse_version_timestamps(staged: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key and add `changed_at` and `loaded_at`, each null if unparseable."""
    return staged.filter(F.col(key).isNotNull()).withColumns(
        {
            "changed_at": times.parse_change_time(F.col("system_modified_at")),
            "loaded_at": times.parse_load_time(F.col("adf_run_time")),
        }
    )


def get_version_sort_columns(versions: DataFrame) -> list[str]:
    """Return the sort columns: change time, load time, then all others as tiebreakers."""
    return [
        *VERSION_TIMESTAMP_COLUMNS,
        *[name for name in versions.columns if name not in VERSION_TIMESTAMP_COLUMNS],
    ]


def current_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return distinct versions with both the latest change and load time per company and key."""
    return filter_rows_at_max(versions, ["company", key], VERSION_TIMESTAMP_COLUMNS)


def get_latest_versions(
    versions: DataFrame, key: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return the last version by `get_version_sort_columns` for each company, key and `per`."""
    return last_per_key(
        versions, ["company", key, *per], get_version_sort_columns(versions)
    )


def get_max_version_timestamps(versions: DataFrame, key: str) -> DataFrame:
    """Return both max timestamps per company and key, and count distinct versions matching both."""
    keys = ["company", key]
    # A current version, if one exists, also sorts last by (changed_at, loaded_at).
    timestamp_counts = (
        versions.groupBy(*versions.columns)
        .count()
        .groupBy(*keys, *VERSION_TIMESTAMP_COLUMNS)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("distinct"))
    )
    maxima = timestamp_counts.groupBy(*keys).agg(
        F.sum("copies").alias("versions"),
        F.max("changed_at").alias("max_changed_at"),
        F.max("loaded_at").alias("max_loaded_at"),
        F.max(F.struct(*VERSION_TIMESTAMP_COLUMNS, "distinct")).alias("top"),
    )
    has_current = F.col("top.changed_at").isNotNull() & (
        F.col("top.loaded_at") == F.col("max_loaded_at")
    )
    num_current = F.when(has_current, F.col("top.distinct")).otherwise(0)
    status = (
        F.when(num_current == 0, "vanished")
        .when(num_current == 1, "single")
        .otherwise("tied")
    )
    return maxima.withColumns(
        {"current_versions": num_current, "verdict": status}
    ).drop("top")


def split_modified_at(modified: Column) -> tuple[Column, Column]:
    """Split a change time into formatted local time and UTC offset, defaulting null values."""
    changed_at = F.coalesce(
        times.parse_change_time(modified), times.time_literal(NEVER_MODIFIED)
    )
    return times.format_micros(changed_at), fill_not_available(
        times.change_time_offset(modified)
    )


def append_dimension(
    table: Table, df: DataFrame, run_at: datetime, source_id: str
) -> DataFrame:
    """Atomically append one run's rows and return them as stored.

    A run is identified by `run_at` and `source_id`, which identifies its inputs. Retries are
    therefore idempotent, while a different build with the same timestamp is a separate run.
    """
    load_df = with_load_timestamp(df, run_at, INSERT_TIMESTAMP_COLUMN)
    load_id = LoadId.at(run_at, source_id)
    insert_select(table.create(TableDefinition(load_df.schema)), load_df, load_id)
    return table.written_by(load_id)

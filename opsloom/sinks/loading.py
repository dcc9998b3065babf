"""Batch load strategies for warehouse tables: append, insert, update and upsert.

Columns are matched by name, empty strings become null, and all rows in a load share one load
timestamp. Invalid rows go to the quarantine table without failing the load. `order_by` names the
columns that uniquely identify and order the rows within a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsloom.functions.columns import named
from opsloom.functions.times import time_literal
from opsloom.operators.joins import lookup, null_safe_anti_join
from opsloom.operators.projection import select_fields
from opsloom.operators.versions import first_per_key, last_per_key
from opsloom.session import run_concurrently, stage
from opsloom.sinks.definition import LOAD_TIMESTAMP_COLUMN
from opsloom.sinks.merging import append_unseen, read_matching_rows
from opsloom.sinks.quarantine import (
    DUPLICATE_KEY,
    REJECT_REASON_COLUMN,
    quarantine,
    get_quarantine_table,
    validate_rows,
)
from opsloom.sinks.table import LoadId, Table


def with_load_timestamp(
    df: DataFrame, run_at: datetime, column_name: str = LOAD_TIMESTAMP_COLUMN
) -> DataFrame:
    """Add a load timestamp column set to `run_at`."""
    return df.withColumn(column_name, time_literal(run_at))


def append_report(
    table: Table,
    df: DataFrame,
    run_at: datetime,
    exclude: Collection[str] = (),
    load: LoadId | None = None,
) -> None:
    """Append to a table without a key. Excluded and missing columns are null in the new rows."""
    df = select_fields(df, exclude=exclude)
    validated = validate_rows(with_load_timestamp(df, run_at), table.definition)
    run_concurrently(
        table.spark,
        lambda: table.append(
            validated.filter(F.col(REJECT_REASON_COLUMN).isNull()), load
        ),
        lambda: _quarantine_rejected_rows(table, validated),
    )


def insert_select(table: Table, df: DataFrame, load: LoadId | None = None) -> None:
    """Append a query result, matching columns by position rather than by name."""
    target_columns = table.definition.schema.names
    if len(df.columns) != len(target_columns):
        raise ValueError(
            f"The table has {len(target_columns)} columns but the rows {len(df.columns)}."
        )
    table.append(df.toDF(*target_columns), load)


def insert_new_keys(
    table: Table, df: DataFrame, order_by: Sequence[str], run_at: datetime
) -> None:
    """Insert the first valid row for each new key and reject the other valid rows as duplicates.

    Existing rows are never updated. The table stores the `order_by` columns, so a retried load
    recognises the rows it already inserted instead of rejecting them.
    """
    definition = table.definition
    validated = validate_rows(with_load_timestamp(df, run_at), definition)
    append_unseen(
        table,
        _deduplicate_valid_rows(validated, definition.keys, order_by, first_per_key),
    )
    join_keys = list(dict.fromkeys([*definition.keys, *order_by]))
    rejected = null_safe_anti_join(validated, table.read(), join_keys)
    _quarantine_rejected_rows(
        table, rejected.fillna({REJECT_REASON_COLUMN: DUPLICATE_KEY}), order_by
    )


def update_by_key(
    table: Table,
    df: DataFrame,
    order_by: Sequence[str],
    run_at: datetime,
    load: LoadId | None = None,
) -> None:
    """Update the supplied columns (including nulls) and the load timestamp of existing rows.

    The latest row per key is applied, and rows with no matching key are ignored.
    """
    keys = table.definition.keys

    def apply_updates(latest: DataFrame) -> None:
        updates = stage(latest)
        update_columns = set(latest.columns) - set(keys)
        existing = select_fields(
            read_matching_rows(table, updates, keys), exclude=update_columns
        )
        table.merge(lookup(existing, updates, keys, "inner"), load)

    _load_latest(table, df, order_by, run_at, apply_updates)


def upsert(
    table: Table,
    df: DataFrame,
    order_by: Sequence[str],
    run_at: datetime,
    load: LoadId | None = None,
) -> None:
    """Insert new keys and fully replace the rows of existing keys, using the latest row per key.

    Existing rows are not read. If `load` is given, a retry cannot overwrite later loads.
    """
    _load_latest(table, df, order_by, run_at, lambda latest: table.merge(latest, load))


def _load_latest(
    table: Table,
    df: DataFrame,
    order_by: Sequence[str],
    run_at: datetime,
    write: Callable[[DataFrame], None],
) -> None:
    definition = table.definition
    validated = validate_rows(
        with_load_timestamp(df, run_at), definition, unstored=order_by
    )
    latest = _deduplicate_valid_rows(validated, definition.keys, order_by, last_per_key)
    run_concurrently(
        table.spark,
        lambda: write(latest),
        lambda: _quarantine_rejected_rows(table, validated, order_by),
    )


def _deduplicate_valid_rows(
    validated: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    deduplicate: Callable[..., DataFrame],
) -> DataFrame:
    if not keys:
        raise ValueError("This kind of load needs a table with a key.")
    sort_key = F.struct(*[F.col("_raw")[name] for name in order_by])
    valid = validated.filter(F.col(REJECT_REASON_COLUMN).isNull()).withColumn(
        "_order", sort_key
    )
    return deduplicate(valid.drop("_raw", REJECT_REASON_COLUMN), keys, ["_order"]).drop(
        "_order"
    )


def _quarantine_rejected_rows(
    table: Table, validated: DataFrame, order_by: Sequence[str] = ()
) -> None:
    """Quarantine rejected rows, casting values to strings to stay compatible with later loads."""
    rejected = validated.filter(F.col(REJECT_REASON_COLUMN).isNotNull()).select(
        "_raw.*", REJECT_REASON_COLUMN
    )
    value_columns = [
        name
        for name in rejected.columns
        if name not in (*order_by, LOAD_TIMESTAMP_COLUMN, REJECT_REASON_COLUMN)
    ]
    stringified = rejected.withColumns(
        {name: named(name).cast("string") for name in value_columns}
    )
    quarantine(
        get_quarantine_table(table),
        stringified,
        [*(order_by or value_columns), LOAD_TIMESTAMP_COLUMN],
    )

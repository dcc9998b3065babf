"""Row validation. Each invalid row is quarantined with one reason instead of failing the load."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, TimestampNTZType

from opsloom.functions.columns import any_of, named
from opsloom.functions.numbers import to_number
from opsloom.functions.text import blank_to_null
from opsloom.functions.times import parse_stored_time
from opsloom.operators.joins import null_safe_anti_join
from opsloom.operators.projection import alias_columns, union_by_name
from opsloom.sinks.definition import TableDefinition
from opsloom.sinks.table import Table

REJECT_REASON_COLUMN = "reject_reason"
TRUNCATION = "truncation"
OTHER = "other"
DUPLICATE_KEY = "duplicate_key"


def validate_rows(
    df: DataFrame, definition: TableDefinition, unstored: Collection[str] = ()
) -> DataFrame:
    """Cast `df` to the table's types and flag invalid rows with a reject reason.

    Empty strings become null. `reject_reason` is `truncation` if a string exceeds its length limit,
    otherwise `other` if a key is null or a cast fails. `_raw` holds the original row.
    Raises if a key column is missing, or if a column is neither in the table nor in `unstored`.
    """
    target_types = {column.name: column.dataType for column in definition.schema}
    if unknown := [
        name for name in df.columns if name not in (*target_types, *unstored)
    ]:
        raise ValueError(f"The table has no columns named {unknown}.")
    if missing := [name for name in definition.keys if name not in df.columns]:
        raise ValueError(f"The rows lack the key columns {missing}.")
    typed_columns = {}
    length_violations = []
    value_violations = []
    for column in (column for column in df.schema if column.name in target_types):
        name, value, target_type = (
            column.name,
            named(column.name),
            target_types[column.name],
        )
        if isinstance(column.dataType, StringType):
            value = blank_to_null(value)
        typed_columns[name] = value
        if column.dataType != target_type:
            typed_columns[name] = try_convert(value, column.dataType, target_type)
            value_violations.append(value.isNotNull() & typed_columns[name].isNull())
        if name in definition.keys:
            value_violations.append(value.isNull())
        if name in definition.limits:
            length_violations.append(
                F.length(typed_columns[name]) > definition.limits[name]
            )
    reason = F.when(any_of(length_violations), TRUNCATION).when(
        any_of(value_violations), OTHER
    )
    return df.select(
        *alias_columns(typed_columns),
        reason.alias(REJECT_REASON_COLUMN),
        F.struct("*").alias("_raw"),
    )


def try_convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast `value` to `target_type`, returning null on failure. Strings are parsed strictly."""
    match source_type, target_type:
        case StringType(), DoubleType():
            return to_number(value)
        case StringType(), TimestampNTZType():
            return parse_stored_time(value)
        case _:
            return value.try_cast(target_type)


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table for `table`."""
    return table.companion("rejects")


def quarantine(
    quarantine_table: Table, rejected: DataFrame, dedup_keys: Sequence[str]
) -> None:
    """Append `rejected` rows not yet quarantined, matching on `dedup_keys` so retries are idempotent."""
    quarantine_table.create(TableDefinition(rejected.schema)).add_columns(
        rejected.schema
    )
    quarantine_table.append(
        null_safe_anti_join(rejected, quarantine_table.read(), dedup_keys)
    )


def load_error_summary(
    rejects_by_table: Mapping[str, DataFrame],
    key: str,
    order_by: str,
    timestamp_column: str,
) -> DataFrame:
    """Count quarantined rows per table, load date and reason, and report the first rejected row."""
    tagged = [
        df.select(
            F.lit(name).alias("table_name"),
            key,
            order_by,
            timestamp_column,
            REJECT_REASON_COLUMN,
        )
        for name, df in rejects_by_table.items()
    ]
    return (
        union_by_name(*tagged)
        .groupBy(
            "table_name",
            F.col(timestamp_column).cast("date").alias("load_date"),
            REJECT_REASON_COLUMN,
        )
        .agg(
            F.count("*").alias("rejected"),
            F.min(order_by).alias(f"first_{order_by}"),
            F.min_by(blank_to_null(named(key)), order_by).alias("first_key"),
        )
    )

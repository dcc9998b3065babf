"""Append JSON array responses to a fixed-schema table, loading each response atomically."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from opsloom.functions.columns import any_of
from opsloom.functions.text import blank_to_null
from opsloom.functions.variants import (
    get_variant_field,
    payload_to_json,
    escape_numbers,
    unescape_numbers,
)
from opsloom.session import run_concurrently, stage
from opsloom.sinks.definition import TableDefinition
from opsloom.sinks.jdbc import JdbcTable
from opsloom.sinks.loading import with_load_timestamp
from opsloom.sinks.quarantine import REJECT_REASON_COLUMN, try_convert, quarantine
from opsloom.sinks.table import LoadId, Table
from opsloom.sources.envelopes import parse_pages

RESPONSE_KEY = ("response_run_at", "response_scan_id")
_TIMESTAMP_COLUMN = "timestamp"


@dataclass(frozen=True)
class Mapped:
    """Mapping from a source `field` to a target `column`, as text, a 64-bit integer or JSON."""

    field: str
    column: str
    kind: Literal["text", "integer", "json"] = "text"

    def __post_init__(self) -> None:
        if self.kind not in ("text", "integer", "json"):
            raise ValueError(f"A column cannot be of kind {self.kind!r}.")

    @property
    def default_type(self) -> DataType:
        """The column type used when the load creates the target table."""
        return LongType() if self.kind == "integer" else StringType()

    def read(self, record: Column, target_type: DataType) -> Column:
        """Extract the field as `target_type`. Empty strings become null for non-string types."""
        if self.kind == "json":
            text = payload_to_json(get_variant_field(record, [self.field]))
        else:
            text = unescape_numbers(get_variant_field(record, [self.field], "string"))
        if isinstance(target_type, StringType):
            return text
        return try_convert(blank_to_null(text), StringType(), target_type)

    def is_absent(self, record: Column) -> Column:
        """Check whether the field is missing from the record. A JSON null counts as present."""
        return get_variant_field(record, [self.field]).isNull()

    def is_mistyped(self, record: Column) -> Column:
        """Check whether an integer field holds anything other than an integer or null."""
        if self.kind != "integer":
            return F.lit(False)
        return ~F.schema_of_variant(get_variant_field(record, [self.field])).isin(
            "BIGINT", "VOID"
        )

    def is_unfit(self, record: Column, target_type: DataType) -> Column:
        """Check whether the field holds a value that cannot be converted to `target_type`."""
        if target_type == self.default_type:
            return F.lit(False)
        return (get_variant_field(record, [self.field], "string") != "") & self.read(
            record, target_type
        ).isNull()


def map_responses(
    pages: DataFrame, mappings: Sequence[Mapped], target_schema: StructType
) -> DataFrame:
    """Return the mapped `rows` of each response's last successful attempt, or a `reject_reason`.

    The reason is `missing_field`, `not_an_integer` or `wrong_type` if a record does not match
    `mappings` or `target_schema`. If no attempt succeeded, it is the outcome of the last attempt.
    """
    if missing_columns := [
        m.column for m in mappings if m.column not in target_schema.names
    ]:
        raise ValueError(f"The table has no columns named {missing_columns}.")
    typed_mappings = [(m, target_schema[m.column].dataType) for m in mappings]
    is_successful = F.col("records").isNotNull()
    has_missing_field = F.exists(
        "records", lambda r: any_of(m.is_absent(r) for m in mappings)
    )
    has_invalid_integer = F.exists(
        "records", lambda r: any_of(m.is_mistyped(r) for m in mappings)
    )
    has_cast_failure = F.exists(
        "records", lambda r: any_of(m.is_unfit(r, dtype) for m, dtype in typed_mappings)
    )
    reason = (
        F.when(~is_successful, F.col("outcome"))
        .when(has_missing_field, "missing_field")
        .when(has_invalid_integer, "not_an_integer")
        .when(has_cast_failure, "wrong_type")
    )
    rows = F.transform(
        "records",
        lambda r: F.struct(
            *[m.read(r, dtype).alias(m.column) for m, dtype in typed_mappings]
        ),
    )
    attempt = F.struct(
        "page_id", reason.alias(REJECT_REASON_COLUMN), rows.alias("rows")
    )
    return (
        parse_pages(pages.withColumn("body", escape_numbers(F.col("body"))))
        .withColumnsRenamed(dict(zip(("run_at", "scan_id"), RESPONSE_KEY)))
        .withColumn("attempt", attempt)
        .groupBy(*RESPONSE_KEY)
        .agg(F.max_by("attempt", F.struct(is_successful, "page_id")).alias("attempt"))
        .select(*RESPONSE_KEY, "attempt.*")
    )


def load_responses(
    pages: DataFrame,
    mappings: Sequence[Mapped],
    target: Table | JdbcTable,
    load_log: Table,
    quarantine_table: Table,
    run_at: datetime | None = None,
) -> DataFrame:
    """Append the responses not yet loaded into `target` and return the table's rows.

    An existing target keeps its columns, their order and their types. Loaded responses are tracked
    in `load_log`; failed and rejected ones go to `quarantine_table`. If `run_at` is given, it is
    written to the `timestamp` column, provided the target has one.
    """
    fields = [StructField(m.column, m.default_type) for m in mappings]
    timestamp_fields = (
        [StructField(_TIMESTAMP_COLUMN, TimestampNTZType())] if run_at else []
    )
    schema = (
        target.create(TableDefinition(StructType([*fields, *timestamp_fields])))
        .read()
        .schema
    )
    responses = stage(map_responses(pages, mappings, schema))
    load_id = LoadId(uuid.uuid4().hex)
    pending = responses.filter(F.col(REJECT_REASON_COLUMN).isNull()).withColumn(
        "load", F.lit(load_id.name)
    )
    load_log.create(TableDefinition(pending.select(*RESPONSE_KEY, "load").schema))

    # A log entry counts only once its load is committed. A `Table` commits the load ID and the
    # rows atomically.
    is_atomic = isinstance(target, Table)
    is_committed = F.col("load").isin((target if is_atomic else load_log).load_names())
    # Explode rows after the last shuffle so each response stays in one database transaction.
    pending = pending.join(
        load_log.read().filter(is_committed), list(RESPONSE_KEY), "left_anti"
    )
    rows = pending.select(F.inline("rows"))
    if run_at and _TIMESTAMP_COLUMN in schema.names:
        rows = with_load_timestamp(rows, run_at, _TIMESTAMP_COLUMN)

    def append_pending() -> None:
        if is_atomic:
            load_log.append(pending)
            target.append(rows, load_id)
        else:
            target.append(rows)
            load_log.append(pending, load_id)

    rejected = responses.filter(F.col(REJECT_REASON_COLUMN).isNotNull()).drop("rows")
    run_concurrently(
        pages.sparkSession,
        append_pending,
        lambda: quarantine(quarantine_table, rejected, ["page_id"]),
    )
    return target.read()

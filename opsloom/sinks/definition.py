"""Warehouse table definitions and the rules for deriving them from input schemas."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from opsloom.functions.text import SHORT_TEXT_LENGTH

LOAD_TIMESTAMP_COLUMN = "data_timestamp"

# Maximum length of a key column converted to string from another type.
_CONVERTED_KEY_MAX_LENGTH = 120


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema, constraints and storage layout.

    `keys` form the primary key. Files are clustered by `lookups`, with the first column taking
    priority. `limits` holds the maximum lengths of string columns. `partition` names the date
    column that the table is partitioned by.
    """

    schema: StructType
    keys: Sequence[str] = ()
    lookups: Sequence[str] = ()
    limits: Mapping[str, int] = field(default_factory=dict)
    partition: str | None = None

    def __post_init__(self) -> None:
        referenced_columns = {*self.keys, *self.lookups, *self.limits, self.partition}
        if unknown := sorted(referenced_columns - {None, *self.schema.names}):
            raise ValueError(f"The table has no columns named {unknown}.")
        if self.keys and self.partition not in (None, *self.keys):
            raise ValueError("The partition of a keyed table must be part of its key.")

    def to_json(self) -> dict[str, Any]:
        """Serialise the definition to a JSON-compatible dict."""
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> TableDefinition:
        """Deserialise a definition produced by `to_json`."""
        return cls(**{**data, "schema": StructType.fromJson(data["schema"])})


def define_table(
    schema: StructType,
    keys: Sequence[str] = (),
    lookups: Sequence[str] = (),
    date_keys: Collection[str] = (),
    *,
    native_types: bool = False,
    limits: Mapping[str, int] | None = None,
) -> TableDefinition:
    """Derive a table definition from an input schema, appending a load timestamp column.

    Strings, doubles, dates and timestamps keep their types. So do 32-bit integers, except in key
    or lookup columns, where they become doubles. Keys in `date_keys` are stored as dates. Other
    types are stored as strings. Set `native_types` to keep the Spark types instead. String key
    and lookup columns get default length limits; `limits` replaces those defaults.
    """
    fields, default_limits = [], {}
    for column in schema:
        name = column.name
        is_key_or_lookup = column.name in keys or column.name in lookups
        if name in keys and name in date_keys:
            storage_type = DateType()
        else:
            storage_type = (
                column.dataType
                if native_types
                else _to_storage_type(column.dataType, is_key_or_lookup)
            )
        if is_key_or_lookup and isinstance(storage_type, StringType):
            is_converted_key = name in keys and storage_type != column.dataType
            default_limits[name] = (
                _CONVERTED_KEY_MAX_LENGTH if is_converted_key else SHORT_TEXT_LENGTH
            )
        if name != LOAD_TIMESTAMP_COLUMN:
            fields.append(StructField(name, storage_type))
    fields.append(StructField(LOAD_TIMESTAMP_COLUMN, TimestampNTZType()))
    limits = default_limits if limits is None else dict(limits)
    return TableDefinition(StructType(fields), list(keys), list(lookups), limits)


def _to_storage_type(source_type: DataType, is_key_or_lookup: bool) -> DataType:
    match source_type:
        case IntegerType() if not is_key_or_lookup:
            return source_type
        case IntegerType() | DoubleType():
            return DoubleType()
        case TimestampNTZType() | TimestampType() | DateType():
            return source_type
        case _:
            return StringType()

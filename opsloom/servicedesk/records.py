"""Field accessors and deduplication helpers for polled records."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsloom.functions.columns import quoted
from opsloom.functions.text import blank_to_null
from opsloom.functions.times import parse_stored_time
from opsloom.functions.variants import get_variant_field
from opsloom.operators.flatten import get_top_level_names
from opsloom.operators.projection import project
from opsloom.operators.versions import first_per_key, last_per_key
from opsloom.sources.landing import PAIR_TYPE

# Fields common to all service-desk entities, and task states: new, in progress, on hold, closed.
KEY = "sys_id"
CREATED = "sys_created_on"
UPDATED = "sys_updated_on"
OPEN_STATES = ("1", "2", "3")
CLOSED_STATE = "7"


@dataclass(frozen=True)
class ArrivalColumns:
    """Ingestion metadata columns holding a record's poll time and delivery order.

    They can be nested in the struct named by `within` to avoid collisions with discovered
    fields, which may have any name.
    """

    polled_at: str
    order: tuple[str, ...]
    within: str = ""

    def column(self, name: str) -> Column:
        """Return the metadata column `name`, reading from the `within` struct if set."""
        return F.col(f"{self.within}.{name}" if self.within else name)

    def sequence(self) -> list[Column]:
        """Return the sort columns listed in `order`."""
        return [self.column(name) for name in self.order]


DELIVERY_ARRIVAL = ArrivalColumns("polled_at", ("delivery_id",))
PAGE_ARRIVAL = ArrivalColumns(
    "run_at", ("page_id", "position"), within="_arrival_5d0c7e91b24a"
)


def value(field: str) -> Column:
    """Return the stored `value` of a pair column."""
    return F.col(f"{quoted(field)}.value")


def display(field: str) -> Column:
    """Return the `display_value` of a pair column."""
    return F.col(f"{quoted(field)}.display_value")


def parse_pair_timestamp(field: str) -> Column:
    """Parse a pair's stored value as a UTC timestamp, returning null if it is invalid."""
    return parse_stored_time(value(field))


def group_name() -> Column:
    """Return a task's assignment group name, or null if it has none."""
    return blank_to_null(display("assignment_group"))


def get_pair_fields(records: DataFrame) -> list[str]:
    """Return the names of the value/display pair columns."""
    return [
        column.name
        for column in records.schema
        if column.dataType.simpleString() == PAIR_TYPE
    ]


def to_pair_columns(records: DataFrame, fields: Iterable[Sequence[str]]) -> DataFrame:
    """Convert page records to one pair column per field, plus an ingestion metadata struct.

    Each entry in `fields` lists a field's aliases. The first is used as the column name.
    """
    pairs = [
        F.coalesce(
            *[get_variant_field(F.col("record"), [name], PAIR_TYPE) for name in aliases]
        ).alias(aliases[0])
        for aliases in fields
    ]
    arrival = F.struct(PAGE_ARRIVAL.polled_at, *PAGE_ARRIVAL.order).alias(
        PAGE_ARRIVAL.within
    )
    return records.select(arrival, *pairs)


def discover_pairs(records: DataFrame, required_fields: Sequence[str]) -> DataFrame:
    """Apply `to_pair_columns` to `required_fields`, followed by all other fields in the records.

    Names that differ only in case are merged into one field, since their columns would collide.
    """
    aliases_by_field = defaultdict(list)
    for name in dict.fromkeys([*required_fields, *get_top_level_names(records)]):
        aliases_by_field[name.lower()].append(name)
    return to_pair_columns(records, aliases_by_field.values())


def get_current_records(
    records: DataFrame, arrival: ArrivalColumns = DELIVERY_ARRIVAL, **columns: Column
) -> DataFrame:
    """Return `columns` from the most recently updated record for each non-empty `sys_id`.

    Invalid update timestamps rank lowest, and ties are resolved by keeping the latest delivery.
    """
    keyed = _select_keyed_records(records, arrival, columns)
    return last_per_key(keyed, [KEY], ["updated_at", *arrival.order]).select(
        KEY, *columns
    )


def get_earliest_records(records: DataFrame, **columns: Column) -> DataFrame:
    """Return `columns` from the earliest version of each non-empty `sys_id`.

    Records with invalid update timestamps are dropped, and ties keep the first delivery.
    """
    keyed = _select_keyed_records(records, DELIVERY_ARRIVAL, columns).filter(
        F.col("updated_at").isNotNull()
    )
    return first_per_key(keyed, [KEY], ["updated_at", *DELIVERY_ARRIVAL.order]).select(
        KEY, *columns
    )


def get_record_versions(records: DataFrame, **columns: Column) -> DataFrame:
    """Return `columns` from the latest delivery per non-empty `sys_id` and valid `updated_at`."""
    keyed = _select_keyed_records(records, DELIVERY_ARRIVAL, columns).filter(
        F.col("updated_at").isNotNull()
    )
    return last_per_key(keyed, [KEY, "updated_at"], DELIVERY_ARRIVAL.order).drop(
        *DELIVERY_ARRIVAL.order
    )


def _select_keyed_records(
    records: DataFrame, arrival: ArrivalColumns, columns: dict[str, Column]
) -> DataFrame:
    version_columns = {KEY: value(KEY), "updated_at": parse_pair_timestamp(UPDATED)}
    return project(
        records.filter(value(KEY) != ""),
        *arrival.sequence(),
        **version_columns,
        **columns,
    )

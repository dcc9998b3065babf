"""Flatten and clean value/display pairs for loading into the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsloom.functions.columns import deduplicate_column_names
from opsloom.functions.text import clean_text, strip_non_ascii, truncate_text
from opsloom.functions.times import parse_display_date, utc_to_local
from opsloom.operators.projection import project, select_fields
from opsloom.servicedesk.entities import Entity
from opsloom.servicedesk.records import (
    KEY,
    display,
    get_pair_fields,
    parse_pair_timestamp,
    value,
)


def expand_value_display(
    fields: Sequence[str],
    transform: Callable[[Column, str], Column] = lambda column, _: column,
) -> dict[str, Column]:
    """Build `<field>_value` and `<field>_display_value`, applying `transform(column, field)`.

    `deduplicate_column_names` resolves name collisions, e.g. between fields `a` and `a_display`.
    """
    accessors = {"value": value, "display_value": display}
    names = deduplicate_column_names(
        [f"{field}_{suffix}" for field in fields for suffix in accessors]
    )
    return dict(
        zip(
            names,
            (
                transform(accessor(f), f)
                for f in fields
                for accessor in accessors.values()
            ),
        )
    )


def local_time_columns(entity: Entity) -> dict[str, Column]:
    """Build a DST-aware local time column, `<field>_aest`, for each time field."""
    return {
        f"{f}_aest": utc_to_local(parse_pair_timestamp(f), entity.zone)
        for f in entity.time_fields
    }


def display_date_columns(fields: Sequence[str]) -> dict[str, Column]:
    """Build `<field>_date` columns by parsing each field's display value as a date."""
    return {f"{field}_date": parse_display_date(display(field)) for field in fields}


def build_load_columns(records: DataFrame, entity: Entity) -> dict[str, Column]:
    """Build an entity's target columns: cleaned pair values, local times, dates and the raw key."""
    if entity.fields:
        records = select_fields(records, [*entity.fields, *entity.time_fields])
    fields = [
        field
        for field in get_pair_fields(records)
        if field.lower() != entity.key.lower()
    ]
    return {
        **expand_value_display(
            fields, lambda column, f: clean_text(column, entity.text_limit(f))
        ),
        **local_time_columns(entity),
        **display_date_columns(entity.date_fields),
        entity.key: value(entity.key),
    }


def parse_display_dates(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse the display dates of `fields` and count failures per delivery in `unreadable`."""
    date_columns = display_date_columns(fields)
    parse_failure_count = sum(
        ((display(field) != "") & F.col(name).isNull()).eqNullSafe(True).cast("int")
        for field, name in zip(fields, date_columns)
    )
    return records.withColumns(date_columns).select(
        "delivery_id",
        value(KEY).alias(KEY),
        *date_columns,
        parse_failure_count.alias("unreadable"),
    )


def text_cleaning_loss(records: DataFrame, entity: Entity) -> DataFrame:
    """Count truncated, stripped and emptied stored values and total characters lost per field."""
    fields = [field for field in get_pair_fields(records) if field != entity.key]
    length_columns, loss_metrics = {}, []
    for index, field in enumerate(fields):
        limit = entity.text_limit(field)
        length_columns[f"raw_{index}"] = F.length(value(field))
        length_columns[f"kept_{index}"] = F.length(
            strip_non_ascii(truncate_text(value(field), limit))
        )
        raw_length = F.col(f"raw_{index}")
        clean_length = F.col(f"kept_{index}")
        loss_metrics.append(
            F.struct(
                F.lit(field).alias("field_name"),
                F.count_if(raw_length > 0).alias("filled"),
                F.count_if(raw_length > limit).alias("truncated"),
                F.count_if((clean_length < raw_length) & (clean_length < limit)).alias(
                    "stripped"
                ),
                F.count_if((raw_length > 0) & (clean_length == 0)).alias("emptied"),
                F.coalesce(F.sum(raw_length - clean_length), F.lit(0)).alias(
                    "characters_lost"
                ),
            )
        )
    totals = project(records, **length_columns).agg(
        F.array(*loss_metrics).alias("losses")
    )
    return totals.select(F.inline("losses"))

"""Column selection, schema alignment and unions by column name."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsloom.functions.columns import named, quoted


def project(rows: DataFrame, *columns: str, **expressions: Column) -> DataFrame:
    """Select `columns`, followed by each of `expressions` aliased to its keyword."""
    return rows.select(*columns, *alias_columns(expressions))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def select_fields(
    rows: DataFrame, include: Collection[str] = (), exclude: Collection[str] = ()
) -> DataFrame:
    """Select the columns in `include` (all if empty) but not in `exclude`, ignoring case."""
    selected = {name.lower() for name in include or rows.columns}
    selected -= {name.lower() for name in exclude}
    return rows.selectExpr(
        *[quoted(name) for name in rows.columns if name.lower() in selected]
    )


def conform_to_schema(rows: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast columns by name to match `schema`, filling missing columns with nulls."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    source_types = {field.name.lower(): field.dataType for field in rows.schema}
    casts = {}
    for field in schema:
        if field.name.lower() not in source_types:
            casts[field.name] = F.lit(None).cast(field.dataType)
        elif (
            source_types[field.name.lower()].simpleString()
            != field.dataType.simpleString()
        ):
            casts[field.name] = named(field.name).cast(field.dataType)
    return rows.withColumns(casts).selectExpr(*map(quoted, schema.names))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

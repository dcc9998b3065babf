"""Flattening of JSON records with an unknown or evolving schema.

Records are variants in a column named `record`. Nested objects become `parent_child` fields at any
depth and arrays are not exploded. Only the field names of each distinct schema are collected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsloom.functions.columns import deduplicate_column_names
from opsloom.functions.text import blank_to_null
from opsloom.functions.variants import get_variant_field, members
from opsloom.session import stage_with_metrics

SEPARATOR = "_"
_INITIAL_DEPTH = 4


@dataclass(frozen=True)
class FlatField:
    """A flattened field. It has multiple paths if, for example, both `a_b` and `a.b` occur."""

    name: str
    paths: tuple[tuple[str, ...], ...]
    is_array: bool
    is_object_elsewhere: bool

    def read(self, record: Column, as_type: str | None = None) -> Column:
        """Return the value, or null if it is missing, JSON null, an empty string or an object."""
        as_type = as_type or ("array<string>" if self.is_array else "string")
        values = [self._read_path(record, path, as_type) for path in self.paths]
        return values[0] if len(values) == 1 else F.coalesce(*values)

    def _read_path(self, record: Column, path: Sequence[str], as_type: str) -> Column:
        value = blank_to_null(get_variant_field(record, path, "string"))
        if as_type != "string":
            value = F.when(value.isNotNull(), get_variant_field(record, path, as_type))
        if self.is_object_elsewhere:
            value = F.when(members(get_variant_field(record, path)).isNull(), value)
        return value


def summarize_leaves(
    records: DataFrame,
    keep_cols: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate the leaf values of all records, at any nesting depth.

    `summarize` receives `keep_cols` with each leaf's `path`, `value` and `kind` (`STRING`, `ARRAY`,
    `VOID` for null or an empty string, `EMPTY` for `{}`, ...) and must retain `kind`. If its result
    still contains unexpanded objects, it is rerun at twice the depth.
    """
    depth = _INITIAL_DEPTH
    while True:
        summary, metrics = stage_with_metrics(
            summarize(_extract_leaves(records, keep_cols, depth)),
            unopened=F.count_if(F.col("kind") == "OBJECT"),
        )
        if not metrics["unopened"]:
            return summary
        depth *= 2


def _extract_leaves(
    records: DataFrame, keep_cols: Sequence[str], depth: int
) -> DataFrame:
    value = F.col("value")
    leaves = records.select(
        *keep_cols, F.explode(members(F.col("record"))).alias("name", "value")
    )
    leaves = leaves.select(*keep_cols, F.array("name").alias("path"), value)
    for _ in range(depth - 1):
        leaves = leaves.select(
            "*", F.explode_outer(members(value)).alias("name", "inner")
        ).select(
            *keep_cols,
            F.expr("if(name IS NULL, path, concat(path, array(name)))").alias("path"),
            F.coalesce("inner", value).alias("value"),
        )
    kind = (
        F.when(F.col("shape") == "OBJECT<>", "EMPTY")
        .when((F.col("shape") == "STRING") & (value.cast("string") == ""), "VOID")
        .otherwise(F.substring_index("shape", "<", 1))
    )
    return leaves.withColumn("shape", F.schema_of_variant(value)).withColumn(
        "kind", kind
    )


def discover_fields(
    records: DataFrame, group: Column
) -> dict[object, tuple[FlatField, ...]]:
    """Map each value of `group` to the flattened fields in any of its records, sorted by name."""
    leaf_types = summarize_leaves(
        records.withColumn("_group", group),
        ["_group"],
        lambda leaves: leaves.select("_group", "path", "kind").distinct(),
    )
    schemas = (
        leaf_types.groupBy("_group")
        .agg(F.sort_array(F.collect_list(F.struct("path", "kind"))).alias("layout"))
        .groupBy("layout")
        .agg(F.collect_list("_group"))
    )
    fields_by_group = {}
    for schema, groups in schemas.collect():
        fields_by_group |= dict.fromkeys(
            groups, _build_flat_fields((tuple(path), kind) for path, kind in schema)
        )
    return fields_by_group


def get_top_level_names(records: DataFrame) -> list[str]:
    """Return the sorted names of the top-level fields found in any record."""
    names = records.select(F.explode(F.map_keys(members(F.col("record"))))).distinct()
    return sorted(name for (name,) in names.collect())


def _build_flat_fields(
    leaf_types: Iterable[tuple[tuple[str, ...], str]],
) -> tuple[FlatField, ...]:
    object_paths = set()
    paths = defaultdict(set)
    kinds = defaultdict(set)
    for path, kind in leaf_types:
        object_paths.update(path[:length] for length in range(1, len(path)))
        if kind == "EMPTY":
            object_paths.add(path)
        else:
            paths[SEPARATOR.join(path)].add(path)
            kinds[SEPARATOR.join(path)].add(kind)
    return tuple(
        FlatField(
            name,
            tuple(sorted(paths[name])),
            is_array=kinds[name] - {"VOID"} == {"ARRAY"},
            is_object_elsewhere=not object_paths.isdisjoint(paths[name]),
        )
        for name in sorted(paths)
    )


def flatten_json(
    records: DataFrame,
    keep_cols: Sequence[str] = (),
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return `keep_cols` and one column per flattened field found in any record.

    Fields that only contain arrays are `array<string>` and all others are strings, unless
    overridden in `types`. Names that collide with `keep_cols` or differ only in case are made
    unique by `deduplicate_column_names`.
    """
    fields = discover_fields(records, F.lit(0)).get(0, ())
    names = deduplicate_column_names([field.name for field in fields], keep_cols)
    values = [
        field.read(F.col("record"), (types or {}).get(field.name)) for field in fields
    ]
    return records.select(*keep_cols, *values).toDF(*keep_cols, *names)

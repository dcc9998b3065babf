"""Publish nightly full extracts as snapshots and diff consecutive runs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsloom.functions.times import SYDNEY, local_day
from opsloom.functions.variants import get_variant_field
from opsloom.operators.flatten import FlatField, discover_fields
from opsloom.operators.projection import project
from opsloom.operators.versions import last_per_key
from opsloom.session import run_concurrently, stage
from opsloom.sinks.snapshots import SnapshotStore, to_json_line, snapshot_path
from opsloom.sinks.table import Table
from opsloom.sources.offset_pages import RUN_KEY, OffsetScans


def export_snapshots(
    pages: DataFrame, store: SnapshotStore, failure_log: Table, timezone: str = SYDNEY
) -> list[str]:
    """Publish each entity's last complete run per local day and return the snapshot paths.

    Records are flattened and empty strings become null. Every line includes all fields found in
    its snapshot. Runs with an incomplete scan are logged and skipped entirely.
    """
    scans = OffsetScans(pages)
    path_col = snapshot_path(local_day(F.col("run_at"), timezone), F.col("entity"))
    runs_with_path = scans.complete_runs().withColumn("snapshot_path", path_col)
    latest_runs = last_per_key(runs_with_path, ["snapshot_path"], ["run_at"])
    lines, path_rows, _ = run_concurrently(
        pages.sparkSession,
        lambda: _to_flat_json_lines(scans.records(latest_runs)),
        latest_runs.select("snapshot_path").collect,
        lambda: scans.report_failures(failure_log),
    )
    paths = sorted(path for (path,) in path_rows)
    store.publish(lines, paths)
    return paths


def _to_flat_json_lines(records: DataFrame) -> DataFrame:
    line = _dispatch_by_schema(
        F.col("snapshot_path"),
        discover_fields(records, F.col("snapshot_path")),
        lambda fields: to_json_line(
            {f.name: f.read(F.col("record"), "variant") for f in fields}
        ),
    )
    return project(records, "snapshot_path", line=line)


def unpivot_snapshot_fields(records: DataFrame, key: str = "sys_id") -> DataFrame:
    """Unpivot published records to one row per non-null field, each with its record's key."""
    fields = F.explode(get_variant_field(F.col("record"), (), "map<string,string>"))
    return (
        records.withColumn(key, get_variant_field(F.col("record"), [key], "string"))
        .select("snapshot_path", key, fields.alias("field_name", "field_value"))
        .filter(F.col("field_value").isNotNull())
    )


def snapshot_diff(pages: DataFrame, key: str = "sys_id") -> DataFrame:
    """Find records `added`, `removed` or `changed` between an entity's successive complete runs."""
    scans = OffsetScans(pages)
    run_window = Window.partitionBy("feed", "entity").orderBy("run_at")
    runs = stage(
        scans.complete_runs().withColumns(
            {
                "run_before": F.lag("run_at").over(run_window),
                "run_after": F.lead("run_at").over(run_window),
            }
        )
    )
    records = scans.records(runs)
    flat_fields = _dispatch_by_schema(
        F.col("entity"),
        discover_fields(records, F.col("entity")),
        _build_name_value_array,
    )
    keyed = project(
        records,
        *RUN_KEY,
        "run_before",
        "run_after",
        "page_id",
        "position",
        **{key: get_variant_field(F.col("record"), [key], "string")},
        fields=flat_fields,
    ).filter(F.col(key) != "")

    # Records are deduplicated by key and run, so each window partition has at most one row per run.
    key_window = Window.partitionBy("feed", "entity", key).orderBy("run_at")
    is_new = ~F.lag("run_at").over(key_window).eqNullSafe(F.col("run_before"))
    is_dropped = ~F.lead("run_at").over(key_window).eqNullSafe(F.col("run_after"))
    changed_fields = F.array_except("fields", F.lag("fields").over(key_window))["name"]
    compared = last_per_key(
        keyed, [*RUN_KEY, key], ["page_id", "position"]
    ).withColumns(
        {"is_new": is_new, "is_dropped": is_dropped, "differing": changed_fields}
    )
    changes = F.array(
        F.when(F.col("is_new"), _change("run_at", "added")).when(
            F.array_size("differing") > 0,
            _change("run_at", "changed", F.array_join("differing", ",")),
        ),
        F.when(F.col("is_dropped"), _change("run_after", "removed")),
    )
    return compared.select("entity", key, F.inline(F.array_compact(changes))).select(
        "entity", "run_at", key, "change", "changed_fields"
    )


def _change(run_column: str, change_type: str, fields: Column | None = None) -> Column:
    return F.struct(
        F.col(run_column).alias("run_at"),
        F.lit(change_type).alias("change"),
        F.lit(fields).cast("string").alias("changed_fields"),
    )


def _build_name_value_array(fields: Sequence[FlatField]) -> Column:
    entries = [
        F.struct(F.lit(f.name), f.read(F.col("record"), "string")) for f in fields
    ]
    return F.array(*entries).cast("array<struct<name:string,value:string>>")


def _dispatch_by_schema(
    group: Column,
    fields_by_group: Mapping[object, tuple[FlatField, ...]],
    build_expr: Callable[[Sequence[FlatField]], Column],
) -> Column:
    """Apply `build_expr` to the fields of each row's group. Equal schemas share a CASE branch."""
    groups_by_fields = defaultdict(list)
    for value, fields in fields_by_group.items():
        groups_by_fields[fields].append(value)
    cases = F.when(F.lit(False), build_expr(()))
    for fields, values in groups_by_fields.items():
        cases = cases.when(group.isin(values), build_expr(fields))
    return cases.otherwise(build_expr(()))

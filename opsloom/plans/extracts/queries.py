"""Jobs and reports on raw HTTP responses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsloom.extracts import mirrors, profiling, snapshots
from opsloom.extracts.plain_loads import Mapped, load_responses
from opsloom.functions.variants import get_variant_field, members
from opsloom.operators.flatten import flatten_json
from opsloom.operators.projection import conform_to_schema, project
from opsloom.plans import RUN_AT
from opsloom.session import run_concurrently
from opsloom.sinks.jdbc import JdbcTable
from opsloom.sinks.snapshots import SnapshotStore
from opsloom.sinks.table import Warehouse
from opsloom.sources import envelopes
from opsloom.sources.landing import read_table
from opsloom.sources.offset_pages import OffsetScans

# Source-to-target column mappings for the three plain feeds.
NETWORK_REPORT_MAPPING = (
    Mapped("id", "report_id", "integer"),
    Mapped("name", "report_name"),
    Mapped("data", "report_data", "json"),
)
SLA_MAPPING = tuple(
    Mapped(name, name) for name in ("task_id", "start_time", "end_time", "status")
)
TASK_MAPPING = (
    Mapped("sys_id", "task_id"),
    Mapped("number", "task_number"),
    Mapped("state", "status"),
    Mapped("opened_at", "opened_at"),
)

INCIDENT_COLUMNS = """
    page_id bigint, position int, caller string, caller_link string, caller_value string,
    location_geo_grid string, location_geo_zone string, location_name string, number string,
    short_description string, state string, sys_created_on string, sys_id string,
    tags array<string>, u_channel string
"""


def _read_feed(
    spark: SparkSession, data_dir: str, feed: str, entity: str | None
) -> DataFrame:
    return envelopes.filter_pages(
        read_table(spark, data_dir, "api_pages"), feed, entity
    )


def scan_json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every page, plus an outcome row for each page with no records."""
    record = F.col("record")
    sys_id = F.when(
        members(get_variant_field(record, ["sys_id"])).isNull(),
        get_variant_field(record, ["sys_id"], "string"),
    ).otherwise(get_variant_field(record, ["sys_id", "value"], "string"))
    fallback_keys = [
        get_variant_field(record, [name], "string") for name in ("id", "task_id")
    ]
    return project(
        envelopes.scan_json_envelope(read_table(spark, data_dir, "api_pages")),
        "page_id",
        "position",
        "outcome",
        record_key=F.coalesce(sys_id, *fallback_keys),
        field_count=F.array_size(F.map_keys(members(record))),
    )


def scan_offset_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Return the records of all complete scans and log incomplete scans to table `failed_scans`.

    If `fields` is given, an extra column holds those fields of each record as JSON.
    """
    pages = read_table(spark, data_dir, "api_pages")
    scans = OffsetScans(pages.filter(F.col("feed").isin("poll", "snapshot")))
    records, _ = run_concurrently(
        spark,
        lambda: scans.records(fields=fields and ["sys_id", *fields]),
        lambda: scans.report_failures(Warehouse(spark, output).table("failed_scans")),
    )
    record = F.col("record")
    sys_id = F.when(
        F.col("feed") == "poll",
        get_variant_field(record, ["sys_id", "value"], "string"),
    )
    return project(
        records,
        "page_id",
        "position",
        "scan_id",
        "entity",
        "run_at",
        "record_offset",
        sys_id=sys_id.otherwise(get_variant_field(record, ["sys_id"], "string")),
        **({"record": F.to_json(record)} if fields else {}),
    )


def export_entity_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    entity: str | None = None,
) -> DataFrame:
    """Publish full extracts of one or all entities as dated NDJSON under `snapshots`."""
    warehouse = Warehouse(spark, output)
    store = SnapshotStore(spark, warehouse.path("snapshots"))
    pages = _read_feed(spark, data_dir, "snapshot", entity)
    published = snapshots.export_snapshots(
        pages, store, warehouse.table("failed_scans")
    )
    return snapshots.unpivot_snapshot_fields(store.read(published))


def snapshot_diff(
    spark: SparkSession, data_dir: str, *, entity: str | None = None
) -> DataFrame:
    """Return the records added, removed and changed between consecutive full extracts."""
    return snapshots.snapshot_diff(_read_feed(spark, data_dir, "snapshot", entity))


def mirror_entity_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    entity: str | None = None,
) -> DataFrame:
    """Sync each `mirror_<entity>` table with the full extracts, soft-deleting missing records."""
    pages = _read_feed(spark, data_dir, "snapshot", entity)
    return mirrors.mirror_entities(pages, Warehouse(spark, output))


def union_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the incident records of all runs and attempts into one table, keeping duplicates."""
    records = envelopes.extract_valid_records(
        _read_feed(spark, data_dir, "snapshot", "incident")
    )
    flat_df = flatten_json(records, ["page_id", "position"], {"tags": "array<string>"})
    schema = StructType.fromDDL(INCIDENT_COLUMNS)
    return conform_to_schema(
        flat_df.select([name for name in flat_df.columns if name in schema.names]),
        schema,
    )


def approx_field_profile(
    spark: SparkSession, data_dir: str, *, entity: str | None = None
) -> DataFrame:
    """Profile the completeness, length and approximate cardinality of extracted string fields."""
    pages = _read_feed(spark, data_dir, "snapshot", entity)
    return profiling.profile_fields(envelopes.extract_valid_records(pages))


def load_network_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    jdbc_url: str | None = None,
    target: str = "network_report_export",
    mapping: Sequence[Mapped] = NETWORK_REPORT_MAPPING,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Append exported monitoring reports, with JSON payloads, to a new or existing table."""
    pages = _read_feed(spark, data_dir, "plain", "network_report")
    return _load_mapped_responses(pages, mapping, target, output, jdbc_url, run_at)


def load_sla_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    jdbc_url: str | None = None,
    target: str = "sla_export",
    mapping: Sequence[Mapped] = SLA_MAPPING,
) -> DataFrame:
    """Append exported SLA records to a new or existing table."""
    pages = _read_feed(spark, data_dir, "plain", "sla")
    return _load_mapped_responses(pages, mapping, target, output, jdbc_url)


def load_task_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    jdbc_url: str | None = None,
    target: str = "task_export",
    mapping: Sequence[Mapped] = TASK_MAPPING,
) -> DataFrame:
    """Append exported task records to a new or existing table using a column mapping."""
    pages = _read_feed(spark, data_dir, "plain", "task")
    return _load_mapped_responses(pages, mapping, target, output, jdbc_url)


def _load_mapped_responses(
    pages: DataFrame,
    mapping: Sequence[Mapped],
    table_name: str,
    output: str | None,
    jdbc_url: str | None,
    run_at: datetime | None = None,
) -> DataFrame:
    if jdbc_url and not output:
        raise ValueError(
            "A database load needs `output`, where it notes what it has loaded."
        )
    warehouse = Warehouse(pages.sparkSession, output)
    target = (
        JdbcTable(pages.sparkSession, jdbc_url, table_name)
        if jdbc_url
        else warehouse.table(table_name)
    )
    load_log = warehouse.table(f"{table_name}_responses")
    reject_log = warehouse.table(f"{table_name}_rejects")
    return load_responses(pages, mapping, target, load_log, reject_log, run_at)

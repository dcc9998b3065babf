"""Individual steps of the snapshot export and plain loads, each run on all pages of its feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsloom.functions import variants
from opsloom.functions.times import local_day
from opsloom.operators import flatten
from opsloom.operators.projection import project
from opsloom.plans import RUN_AT
from opsloom.sinks import snapshots
from opsloom.sinks.table import Warehouse
from opsloom.sources.envelopes import extract_valid_records, filter_pages
from opsloom.sources.landing import read_table


def local_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's run date in Sydney time and the corresponding snapshot path."""
    run_date = local_day(F.col("run_at"))
    return project(
        read_table(spark, data_dir, "api_pages"),
        "page_id",
        "run_at",
        local_day=run_date,
        snapshot_path=snapshots.snapshot_path(run_date, F.col("entity")),
    )


def flatten_json(
    spark: SparkSession, data_dir: str, *, entity: str = "asset"
) -> DataFrame:
    """Flatten all extracted records of an entity into one column per leaf field."""
    pages = filter_pages(read_table(spark, data_dir, "api_pages"), "snapshot", entity)
    return flatten.flatten_json(extract_valid_records(pages), ["page_id", "position"])


def payload_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported monitoring report's payload as a JSON string, or null if missing."""
    pages = filter_pages(
        read_table(spark, data_dir, "api_pages"), "plain", "network_report"
    )
    pages = pages.withColumn("body", variants.escape_numbers(F.col("body")))
    payload = variants.payload_to_json(
        variants.get_variant_field(F.col("record"), ["data"])
    )
    return project(
        extract_valid_records(pages), "page_id", "position", report_data=payload
    )


def write_ndjson(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    entity: str = "asset",
) -> DataFrame:
    """Write an entity's flattened records to the `<entity>.json` directory and read them back."""
    flat_df = flatten_json(spark, data_dir, entity=entity)
    path = Warehouse(spark, output).path(f"{entity}.json")
    snapshots.write_ndjson(flat_df, path)
    return spark.read.schema(flat_df.schema).json(path)


def write_daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Publish the device snapshot for the run date in Sydney time and read it back."""
    devices = read_table(spark, data_dir, "devices").select(
        "device_id", "name", "display_name"
    )
    store = snapshots.SnapshotStore(spark, Warehouse(spark, output).path("snapshots"))
    snapshot_name = store.write_daily_snapshot(devices, "monitoring", "device", run_at)
    typed_record = F.col("record").cast(devices.schema)
    return (
        store.read([snapshot_name])
        .withColumn("record", typed_record)
        .select("snapshot_path", "record.*")
    )

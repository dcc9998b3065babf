"""Historical device listings from the monitoring service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsloom.functions.variants import get_variant_field
from opsloom.operators.projection import project
from opsloom.operators.versions import last_per_key
from opsloom.sources.envelopes import filter_pages
from opsloom.sources.offset_pages import OffsetScans


def get_latest_device_listings(pages: DataFrame) -> DataFrame:
    """Return each device's latest record from a complete scan, with its `listed_at` timestamp."""
    record = F.col("record")
    entries = project(
        OffsetScans(filter_pages(pages, "listing", "device")).records(),
        "page_id",
        "position",
        device_id=get_variant_field(record, ["id"], "bigint"),
        listed_at=F.col("run_at"),
        listed_name=get_variant_field(record, ["name"], "string"),
        listed_display_name=get_variant_field(record, ["displayName"], "string"),
    ).filter(F.col("device_id").isNotNull())
    latest = last_per_key(entries, ["device_id"], ["listed_at", "page_id", "position"])
    return latest.drop("page_id", "position")


def find_listing_changes(listings: DataFrame, devices: DataFrame) -> DataFrame:
    """Find devices that are `unlisted`, `retired` or `renamed` relative to the latest listings.

    Report rows are keyed by name, so each of these changes starts or ends a series in the reports.
    """
    current = project(
        devices, "device_id", "name", "display_name", is_current=F.lit(True)
    )
    same_names = F.col("name").eqNullSafe(F.col("listed_name"))
    same_names &= F.col("display_name").eqNullSafe(F.col("listed_display_name"))
    change = (
        F.when(F.col("listed_at").isNull(), "unlisted")
        .when(F.col("is_current").isNull(), "retired")
        .when(~same_names, "renamed")
    )
    compared = current.join(listings, "device_id", "full").withColumn("change", change)
    return compared.filter(F.col("change").isNotNull()).drop("is_current")

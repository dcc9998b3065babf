"""Parse HTTP response bodies into records and classify the outcome of each page."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsloom.functions.variants import ARRAY, get_variant_field, with_parsed_json

# JSON path to each feed's records array. Unlisted feeds return a top-level array.
FEED_PATHS = {
    "poll": ("result",),
    "snapshot": ("result",),
    "listing": ("data", "items"),
}

EnvelopePath = Sequence[str] | Mapping[str, Sequence[str]]


def filter_pages(pages: DataFrame, feed: str, entity: str | None = None) -> DataFrame:
    """Filter pages by feed and, optionally, by entity."""
    feed_pages = pages.filter(F.col("feed") == feed)
    return (
        feed_pages if entity is None else feed_pages.filter(F.col("entity") == entity)
    )


def parse_pages(pages: DataFrame, path: EnvelopePath = FEED_PATHS) -> DataFrame:
    """Replace each page's `body` with `records`, an array of variants, and an `outcome`.

    `path` is the JSON path to the array, or a mapping from feed to path. The outcome is the first
    match among `not_found`, `failed`, `malformed`, `no_array`, `empty` and `ok`. The last two count
    as successful; all other pages have null `records`.
    """
    status = F.col("http_status")
    outcome = (
        F.when(status == 404, "not_found")
        .when(~status.eqNullSafe(200), "failed")
        .when(F.col("_json").isNull(), "malformed")
        .when(F.col("records").isNull(), "no_array")
        .when(F.size("records") == 0, "empty")
        .otherwise("ok")
    )
    return (
        with_parsed_json(pages, F.when(status == 200, F.col("body")), "_json")
        .withColumn("records", _extract_array(F.col("_json"), path))
        .withColumn("outcome", outcome)
        .drop("body", "_json")
    )


def _extract_array(body: Column, path: EnvelopePath) -> Column:
    if not isinstance(path, Mapping):
        return get_variant_field(body, path, ARRAY)
    records = _extract_array(body, ())
    for feed, feed_path in path.items():
        records = F.when(
            F.col("feed") == feed, _extract_array(body, feed_path)
        ).otherwise(records)
    return records


def scan_json_envelope(
    pages: DataFrame, path: EnvelopePath = FEED_PATHS, schema: str = "variant"
) -> DataFrame:
    """Return one row per `record`, cast to `schema`, with its 0-based `position` and page columns.

    A page without records yields one row with null `record` and `position` to retain its `outcome`.
    """
    records = _explode_records(parse_pages(pages, path))
    return records.withColumn("record", F.col("record").try_cast(schema))


def page_records(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per `record`, with its 0-based `position`."""
    return _explode_records(parsed_pages).filter(F.col("position").isNotNull())


def extract_valid_records(pages: DataFrame) -> DataFrame:
    """Return the records from all successful pages, without deduplicating attempts."""
    return page_records(parse_pages(pages))


def _explode_records(parsed_pages: DataFrame) -> DataFrame:
    exploded = F.posexplode_outer("records").alias("position", "record")
    return parsed_pages.select("*", exploded).drop("records")


def get_last_successful_attempts(
    parsed_pages: DataFrame, request_keys: Sequence[str]
) -> DataFrame:
    """Return the `page_id` and `records` of the latest successful page for each request."""
    latest_records = F.max_by("records", "page_id").alias("records")
    successful = parsed_pages.filter(F.col("records").isNotNull())
    return successful.groupBy(*request_keys).agg(
        F.max("page_id").alias("page_id"), latest_records
    )


def bad_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return failed or invalid pages with a `reject_reason`. Empty pages and 404s are excluded."""
    return parsed_pages.filter(
        F.col("outcome").isin("failed", "malformed", "no_array")
    ).select(
        "page_id",
        "run_at",
        "scan_id",
        "page_offset",
        "http_status",
        F.col("outcome").alias("reject_reason"),
    )

"""Ingest pages from a live service in parallel, using a caller-supplied `fetch` function.

Every attempt is recorded as a row, including failures, so that `OffsetScans` can distinguish
complete scans from incomplete ones.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from datetime import date, datetime
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsloom.functions.times import epoch_millis, time_literal
from opsloom.functions.variants import get_variant_field, with_parsed_json
from opsloom.operators.joins import null_safe_semi_join, null_safe_anti_join
from opsloom.operators.projection import project
from opsloom.operators.ranks import with_global_row_index
from opsloom.session import stage
from opsloom.sinks.definition import TableDefinition
from opsloom.sinks.quarantine import quarantine
from opsloom.sinks.table import Table
from opsloom.sources import client
from opsloom.sources.client import Attempt, ServiceClient
from opsloom.sources.cursor_pages import CursorChains
from opsloom.sources.envelopes import FEED_PATHS
from opsloom.sources.landing import SCHEMAS
from opsloom.sources.offset_pages import SCAN_KEY, OffsetScans

_log = logging.getLogger(__name__)

# Serialize the client module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(client)

# JSON paths within a time-series response. The key for metric names has two spellings.
DATAPOINT_PATHS = (("data", "dataPoints"), ("data", "datapoints"))
TIMES_PATH = ("data", "time")
CELLS_PATH = ("data", "values")
CURSOR_PATH = ("nextPageParams",)

_REQUEST_COLUMNS = "period array<bigint>, fields array<string>"
_ATTEMPT_COLUMNS = (
    "step bigint, attempt int, cursor string, http_status int, body string"
)
_ATTEMPT_TYPES = (pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.string())
# A task flushes its buffer to Spark once it reaches this attempt count or total body length.
_MAX_BATCH_ATTEMPTS = 2000
_MAX_BATCH_CHARS = 2**22


def fetch_offset_pages(
    scans: DataFrame, service: ServiceClient, lanes: int = 5
) -> DataFrame:
    """Fetch each scan (`feed`, `entity`, `run_at`, `scan_id`, `page_limit`) by limit and offset.

    The page count is not known in advance, so pages are assigned round-robin to parallel readers
    (lanes): lane i reads pages i, i + `lanes`, and so on. A page that exhausts its retries stops
    its lane and leaves a gap, which marks the scan incomplete.
    """

    def read_lane(scan: dict[str, Any]) -> Iterator[Attempt]:
        path = FEED_PATHS.get(scan["feed"], ())
        return service.read_by_offset(
            scan, path, scan["page_limit"], scan.pop("lane"), lanes
        )

    last_lane = F.when(F.col("page_limit") > 0, lanes - 1).otherwise(0)
    scan_lanes = scans.withColumn("lane", F.explode(F.sequence(F.lit(0), last_lane)))
    fetched = stage(
        _fetch_all(scan_lanes, [*SCAN_KEY, "lane"], service.connections, read_lane)
    )
    offset = F.col("step") * F.col("page_limit")
    return fetched.withColumn("page_offset", offset).drop("lane", "step", "cursor")


def fetch_cursor_pages(instances: DataFrame, service: ServiceClient) -> DataFrame:
    """Fetch sample pages for all instances in parallel, using cursor pagination.

    Each instance supplies its own `fields` and `period`; an empty list means no filter.
    Output rows combine the instance, `Attempt` and parsed page columns. Only failed attempts
    retain their `body`.
    """

    def read_instance(instance: dict[str, Any]) -> Iterator[Attempt]:
        instance_client = replace(service, fields=instance["fields"])
        period = tuple(instance["period"])
        return instance_client.read_by_cursor(
            instance, TIMES_PATH, CURSOR_PATH, period or None
        )

    fetched = _fetch_all(instances, ["instance_id"], service.connections, read_instance)
    return stage(_parse_sample_pages(fetched))


def land_scans(
    scans: DataFrame, service: ServiceClient, table: Table, lanes: int = 5
) -> DataFrame:
    """Append the pages of `scans` to a table with the `api_pages` schema and return its contents.

    Scans that are already complete in the table are skipped, so a rerun fetches only the rest.
    """
    table.create(TableDefinition(StructType.fromDDL(SCHEMAS["api_pages"])))
    last_id = table.read().agg(F.max("page_id")).first()[0]
    scans = stage(scans.distinct())
    if last_id is not None:
        existing_scans = OffsetScans(null_safe_semi_join(table.read(), scans, SCAN_KEY))
        scans = null_safe_anti_join(scans, existing_scans.complete_scans(), SCAN_KEY)
    fetched = fetch_offset_pages(scans, service, lanes)
    table.append(
        _with_page_ids(fetched, [*SCAN_KEY, "page_offset", "attempt"], last_id)
    )
    return table.read()


def land_samples(
    instances: DataFrame,
    service: ServiceClient,
    table: Table,
    fetched_at: datetime,
    period: tuple[date, date] | None = None,
) -> DataFrame:
    """Append the pages of `instances` to a `sample_pages`-style table; return those for `period`.

    An optional `fields` column overrides the service's metrics per instance. Failed attempts are
    written to `<table>_failures`, with `gave_up` set if the page was never fetched. A rerun for the
    same period refetches only broken cursor chains and appends only their missing pages.
    """
    table.create(
        TableDefinition(
            StructType.fromDDL(f"{SCHEMAS['sample_pages']}, {_REQUEST_COLUMNS}")
        )
    )
    bounds = F.lit([*map(epoch_millis, period or ())]).cast("array<bigint>")
    fields = (
        F.col("fields")
        if "fields" in instances.columns
        else F.lit(list(service.fields))
    )
    pending = project(
        instances,
        "device_id",
        "instance_id",
        period=bounds,
        fields=fields.cast("array<string>"),
    ).distinct()
    last_id = table.read().agg(F.max("page_id")).first()[0]
    existing_pages = table.read().filter(F.col("period") == bounds)
    if last_id is not None:
        chains = CursorChains(existing_pages)
        finished = chains.outcomes(chains.visited()).filter("outcome <> 'broken'")
        pending = null_safe_anti_join(pending, finished, ["instance_id"])

    fetched = fetch_cursor_pages(pending, service)
    attempts = fetched.withColumn("fetched_at", time_literal(fetched_at))
    _log_failures(attempts, table.companion("failures"))
    pages = attempts.filter(F.col("times").isNotNull())
    new_pages = null_safe_anti_join(
        pages, existing_pages, ["instance_id", "page_params"]
    )
    table.append(
        _with_page_ids(new_pages, ["instance_id", "device_id", "step"], last_id)
    )
    return table.read().filter(F.col("period") == bounds)


def _parse_sample_pages(attempts: DataFrame) -> DataFrame:
    """Parse responses into page columns. Failed attempts have null `times` and retain `body`."""

    def get_field(data_type: str, *path: str) -> Column:
        return get_variant_field(F.col("json"), path, data_type)

    page_cols = {
        "page_params": F.col("cursor"),
        "next_page_params": get_field("string", *CURSOR_PATH),
        "datapoints": F.coalesce(
            *[get_field("array<string>", *path) for path in DATAPOINT_PATHS]
        ),
        "times": get_field("array<bigint>", *TIMES_PATH),
        "cells": get_field("array<array<string>>", *CELLS_PATH),
    }
    ok_body = F.when(F.col("http_status") == 200, F.col("body"))
    pages = (
        with_parsed_json(attempts, ok_body, "json").withColumns(page_cols).drop("json")
    )
    return pages.withColumn("body", F.when(F.isnull("times"), F.col("body")))


def _log_failures(attempts: DataFrame, failure_table: Table) -> None:
    request_keys = ["instance_id", "page_params"]
    attempt_keys = [*request_keys, "period", "fetched_at", "attempt"]
    successful = project(
        attempts.filter("times IS NOT NULL"), *request_keys, gave_up=F.lit(False)
    )
    failed = attempts.filter("times IS NULL").select(
        *attempt_keys, "http_status", "body"
    )
    failed = stage(
        failed.join(successful, request_keys, "left").fillna({"gave_up": True})
    )
    quarantine(failure_table, failed, attempt_keys)
    if not failed.filter("gave_up").isEmpty():
        _log.warning("Some sample pages kept failing; see %s", failure_table.location)


def _with_page_ids(
    pages: DataFrame, sort_cols: list[str], last_id: int | None
) -> DataFrame:
    """Assign sequential page IDs after `last_id`, sorting only the keys and not the bodies."""
    indexed_keys = with_global_row_index(
        pages.select(*sort_cols), [F.col(name) for name in sort_cols], "page_id"
    )
    return pages.join(indexed_keys, sort_cols).withColumn(
        "page_id", F.col("page_id") + (last_id or 0) + 1
    )


def _fetch_all(
    df: DataFrame,
    sort_cols: Sequence[str],
    connections: int,
    read_fn: Callable[[dict[str, Any]], Iterator[Attempt]],
) -> DataFrame:
    """Call `read_fn` for each row. Stage the result, since refetching may return different data.

    Each connection processes one partition in `sort_cols` order, to make good use of the source's
    indexes and caches.
    """
    schema = StructType(
        [*df.schema, *StructType.fromDDL(_ATTEMPT_COLUMNS)]
    ).toNullable()

    def build_batch(batch: pa.RecordBatch, buffer: list[tuple]) -> pa.RecordBatch:
        row_indices, *columns = zip(*buffer)
        arrays = map(pa.array, columns, _ATTEMPT_TYPES)
        return pa.record_batch(
            [*batch.take(pa.array(row_indices)).columns, *arrays], schema.names
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, char_count = [], 0
            for row_index, row in enumerate(batch.to_pylist()):
                for attempt in read_fn(row):
                    buffer.append((row_index, *attempt))
                    char_count += len(attempt.body or "")
                    if (
                        len(buffer) >= _MAX_BATCH_ATTEMPTS
                        or char_count >= _MAX_BATCH_CHARS
                    ):
                        yield build_batch(batch, buffer)
                        buffer, char_count = [], 0
            if buffer:
                yield build_batch(batch, buffer)

    partitioned = df.repartition(connections).sortWithinPartitions(*sort_cols)
    return partitioned.mapInArrow(read_partition, schema)

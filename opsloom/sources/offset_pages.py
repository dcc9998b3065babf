"""Read collections fetched with limit/offset pagination, validating completeness before use."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsloom.functions.variants import members
from opsloom.operators.joins import lookup
from opsloom.operators.projection import union_by_name
from opsloom.session import stage
from opsloom.sinks.definition import TableDefinition
from opsloom.sinks.merging import read_matching_rows
from opsloom.sinks.table import Table
from opsloom.sources.envelopes import (
    FEED_PATHS,
    EnvelopePath,
    parse_pages,
    page_records,
)

_log = logging.getLogger(__name__)

RUN_KEY = ("feed", "entity", "run_at")
SCAN_KEY = (*RUN_KEY, "scan_id")


class OffsetScans:
    """The offset-paginated scans in a landing table of API pages.

    The latest successful attempt is used for each offset. A scan ends at its lowest offset with an
    empty page or a 404. It is complete if the limits of the preceding pages sum to that offset.
    These checks use page metadata only, so response bodies are never grouped by scan.
    Each body is parsed once, and its records are staged for all downstream steps.
    """

    def __init__(self, pages: DataFrame, path: EnvelopePath = FEED_PATHS) -> None:
        self._opened = stage(parse_pages(pages, path))
        self._ledger = stage(_summarize_offsets(self._opened))
        self._scans = stage(_summarize_scans(self._ledger))

    def complete_scans(self) -> DataFrame:
        """Return the keys of all complete scans."""
        return self._scans.filter("complete").select(*SCAN_KEY)

    def complete_runs(self) -> DataFrame:
        """Return the runs whose scans are all complete."""
        runs = self._scans.groupBy(*RUN_KEY).agg(
            F.bool_and("complete").alias("complete")
        )
        return runs.filter("complete").drop("complete")

    def failures(self) -> DataFrame:
        """Return the incomplete scans, each with the `first_missing_offset` to resume from.

        That offset is null if no page is missing and the pages overlap instead.
        """
        return self._scans.filter("NOT complete").drop("complete")

    def report_failures(self, failure_table: Table) -> None:
        """Sync `failure_table` with these scans' `failures`, and warn if it is not empty."""
        failures = self.failures()
        failure_table.create(TableDefinition(failures.schema, SCAN_KEY))
        failure_table.merge(
            failures, deleted=read_matching_rows(failure_table, self._scans, SCAN_KEY)
        )
        if not failure_table.read().isEmpty():
            _log.warning(
                "Some scans are incomplete and were not used; see %s",
                failure_table.location,
            )

    def records(
        self, runs: DataFrame | None = None, fields: Sequence[str] = ()
    ) -> DataFrame:
        """Return the records of complete scans, optionally limited to the given complete `runs`.

        Each row includes its `record_offset` in the collection and any extra columns from `runs`.
        If `fields` is given, each record is pruned to those fields.
        """
        scans = self._scans.filter("complete").select(*SCAN_KEY, "end_offset")
        if runs is not None:
            scans = lookup(scans, runs, RUN_KEY, "inner")
        extra_cols = scans.drop(*SCAN_KEY, "end_offset").columns
        valid_offsets = self._ledger.join(scans, list(SCAN_KEY)).filter(_is_counted())
        # Staging gives the page IDs a known size, so a small set can be broadcast to avoid
        # shuffling the bodies.
        page_ids = stage(valid_offsets.select("page_id", *extra_cols))
        records = page_records(self._opened.join(page_ids, "page_id")).withColumn(
            "record_offset", F.col("page_offset") + F.col("position")
        )
        if not fields:
            return records
        selected_fields = F.map_filter(
            members(F.col("record")), lambda name, _: name.isin(*fields)
        )
        return records.withColumn("record", F.to_variant_object(selected_fields))


def _summarize_offsets(parsed_pages: DataFrame) -> DataFrame:
    successful_page_id = F.when(F.col("outcome").isin("ok", "empty"), F.col("page_id"))
    is_empty = F.coalesce(
        F.max_by(F.col("outcome") == "empty", successful_page_id), F.lit(False)
    )
    return parsed_pages.groupBy(*SCAN_KEY, "page_offset").agg(
        F.max(successful_page_id).alias("page_id"),
        F.max_by("page_limit", successful_page_id).alias("page_limit"),
        (is_empty | F.bool_or(F.col("outcome") == "not_found")).alias("is_end"),
    )


def _summarize_scans(offset_summary: DataFrame) -> DataFrame:
    offset = F.col("page_offset")
    end = F.col("end_offset")
    # A scan must cover offset 0 and the offset that follows each successful page.
    expected = offset_summary.select(
        *SCAN_KEY,
        F.explode(F.array(F.lit(0), offset + F.col("page_limit"))).alias("page_offset"),
    )
    received = offset_summary.filter("page_id IS NOT NULL OR is_end").select(
        *SCAN_KEY, offset, "is_end"
    )
    bounds = (
        union_by_name(received, expected)
        .groupBy(*SCAN_KEY, offset)
        .agg(F.max("is_end").alias("is_end"))
        .groupBy(*SCAN_KEY)
        .agg(
            F.min(F.when(F.col("is_end"), offset)).alias("end_offset"),
            F.min(F.when(F.col("is_end").isNull(), offset)).alias("unanswered"),
        )
    )
    first_missing = F.when(
        end.isNull() | (F.col("unanswered") < end), F.col("unanswered")
    )
    total_limit = F.sum(F.when(_is_counted(), F.col("page_limit")).otherwise(0))
    return (
        lookup(offset_summary, bounds, SCAN_KEY)
        .groupBy(*SCAN_KEY, end, first_missing.alias("first_missing_offset"))
        .agg(total_limit.eqNullSafe(end).alias("complete"))
    )


def _is_counted() -> Column:
    return F.col("page_id").isNotNull() & (F.col("page_offset") < F.col("end_offset"))

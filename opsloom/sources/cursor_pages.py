"""Reconstruct sample histories fetched with cursor pagination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsloom.functions.text import blank_to_null
from opsloom.functions.times import millis_to_time
from opsloom.operators.graphs import follow_chains
from opsloom.operators.joins import lookup, null_safe_semi_join
from opsloom.operators.projection import project
from opsloom.operators.versions import last_per_key
from opsloom.session import stage, stage_with_metrics


class CursorChains:
    """The chain of cursor-linked pages for each instance, starting at the page with no cursor.

    Pages are deduplicated by cursor, keeping the latest fetch. All chains are traversed in parallel
    by pointer jumping, so no task holds a whole chain and their length is unbounded. A chain with
    consecutive page IDs, as produced by a single ingestion run, needs no pointer jumping.
    """

    def __init__(self, pages: DataFrame) -> None:
        links = project(
            pages,
            "instance_id",
            "page_id",
            cursor=F.coalesce("page_params", F.lit("")),
            next_cursor=blank_to_null(F.col("next_page_params")),
            samples=F.coalesce(F.array_size(F.array_compact("times")), F.lit(0)),
            last_ms=F.array_max("times"),
        )
        latest = stage(last_per_key(links, ["instance_id", "cursor"], ["page_id"]))
        successors = latest.selectExpr(
            "instance_id", "cursor AS next_cursor", "page_id AS successor"
        )
        self._links = stage(lookup(latest, successors, ["instance_id", "next_cursor"]))
        self._instances, metrics = stage_with_metrics(
            _summarize_per_instance(self._links),
            pages=F.sum("kept_pages"),
            consecutive=F.sum(F.when(F.col("is_consecutive"), F.col("kept_pages"))),
        )
        # Splitting out consecutive chains costs a full pass, so only do it if they hold most pages.
        self._mostly_consecutive = (metrics["consecutive"] or 0) * 2 > (
            metrics["pages"] or 0
        )

    def visited(self) -> DataFrame:
        """Return one row per reachable page, with its 0-based chain position in `place`.

        `leads_on` indicates whether `next_cursor` points to an existing page.
        """
        return project(
            (
                self._placed_by_id()
                if self._mostly_consecutive
                else _order_by_pointer_jumping(self._links)
            ),
            *("instance_id", "place", "page_id", "next_cursor", "samples", "last_ms"),
            leads_on=F.col("successor").isNotNull(),
        )

    def outcomes(self, visited: DataFrame) -> DataFrame:
        """Return each instance's chain outcome (`complete`, `broken` or `loop`) and statistics."""
        outcome = (
            F.when(F.col("next_cursor").isNull(), "complete")
            .when(F.col("leads_on"), "loop")
            .otherwise("broken")
        )
        chain_stats = visited.groupBy("instance_id").agg(
            F.max_by(outcome, "place").alias("outcome"),
            F.count("*").alias("pages"),
            F.sum("samples").alias("samples"),
            F.max("last_ms").alias("last_ms"),
        )
        return (
            self._instances.join(chain_stats, "instance_id", "left")
            .fillna({"outcome": "broken", "pages": 0, "samples": 0})
            .select(
                "instance_id",
                "outcome",
                "pages",
                (F.col("kept_pages") - F.col("pages")).alias("unreached_pages"),
                "samples",
                millis_to_time(F.col("last_ms")).alias("last_sample_at"),
            )
        )

    def _placed_by_id(self) -> DataFrame:
        """Derive positions from page IDs in consecutive chains; use pointer jumping elsewhere."""
        join_keys = ["instance_id"]
        chain_starts = self._instances.filter("is_consecutive").select(
            *join_keys, "first_id"
        )
        nonconsecutive = stage(
            self._instances.filter("NOT is_consecutive").select(*join_keys)
        )
        return (
            lookup(self._links, chain_starts, join_keys, "inner", match_nulls=True)
            .withColumn("place", F.col("page_id") - F.col("first_id"))
            .drop("first_id")
            .unionByName(
                _order_by_pointer_jumping(
                    stage(null_safe_semi_join(self._links, nonconsecutive, join_keys))
                )
            )
        )


def _order_by_pointer_jumping(links: DataFrame) -> DataFrame:
    nodes = links.withColumn("node", F.col("page_id"))
    positions = follow_chains(nodes, nodes.filter(F.col("cursor") == ""))
    return nodes.join(positions, "node").drop("node")


def _summarize_per_instance(links: DataFrame) -> DataFrame:
    """Return each instance's deduplicated page count, lowest page ID and `is_consecutive` flag.

    A chain is consecutive if it starts at that ID and every page but the last links to the next ID.
    """
    page_id = F.col("page_id")
    page_count = F.count("*")
    first_id, last_id = F.min(page_id), F.max(page_id)
    links_to_next_id = F.col("successor").eqNullSafe(F.try_add(page_id, F.lit(1)))
    is_consecutive = (
        (F.min(F.when(F.col("cursor") == "", page_id)) == first_id)
        & (F.min(F.when(~links_to_next_id, page_id)) == last_id)
        & (F.try_subtract(last_id, first_id) == page_count - 1)
    )
    return links.groupBy("instance_id").agg(
        page_count.alias("kept_pages"),
        first_id.alias("first_id"),
        F.coalesce(is_consecutive, F.lit(False)).alias("is_consecutive"),
    )

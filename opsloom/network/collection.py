"""Fetch the samples that the reports need from the monitoring service."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsloom.functions.numbers import to_number
from opsloom.network.inventory import (
    HOST_STATUS,
    PING,
    PORTS_32_BIT,
    PORTS_64_BIT,
    is_source,
    prefer_source,
    resolve_instances,
)
from opsloom.network.kpis import PING_MEASURES, PORT_MEASURES
from opsloom.network.samples import (
    METRICS,
    explode_samples,
    idle_seconds_cell,
    metric_by_name,
)
from opsloom.session import stage
from opsloom.sinks.table import Table
from opsloom.sources.client import ServiceClient
from opsloom.sources.cursor_pages import CursorChains
from opsloom.sources.service import land_samples

_PORT_METRICS = tuple(METRICS[measure] for measure in PORT_MEASURES)
# An empty list requests every metric, which is required when cells are read by position.
REPORTED_METRICS = {
    HOST_STATUS: (),
    PING: tuple(METRICS[measure] for measure in PING_MEASURES),
    PORTS_64_BIT: _PORT_METRICS,
    PORTS_32_BIT: _PORT_METRICS,
}


def collect_samples(
    sources: DataFrame,
    service: ServiceClient,
    table: Table,
    period: tuple[date, date],
    fetched_at: datetime,
    metrics: Mapping[str, Sequence[str]] = REPORTED_METRICS,
) -> DataFrame:
    """Ingest the samples in `period` for all instances of the data sources named in `metrics`.

    Returns the pagination outcome per instance and metric, with counts of stored `pages`, `samples`
    and numeric `readings`, and the readings' `total`. An empty metric list reports `idle_seconds`.
    """
    field_lists = [
        F.when(is_source(name), F.lit(list(fields))) for name, fields in metrics.items()
    ]
    instances = prefer_source(resolve_instances(sources, *metrics))
    instances = stage(
        instances.withColumn("fields", F.coalesce(*field_lists).cast("array<string>"))
    )
    pages = land_samples(instances, service, table, fetched_at, period)

    has_fields = F.size("fields") > 0
    metric = F.explode(
        F.when(has_fields, F.col("fields")).otherwise(F.lit(["idle_seconds"]))
    )
    cell = F.when(has_fields, metric_by_name(F.col("metric"))).otherwise(
        idle_seconds_cell(F.col("cells"))
    )
    metric_totals = (
        explode_samples(pages.withColumn("metric", metric))
        .withColumn("value", to_number(cell))
        .groupBy("instance_id", "metric")
        .agg(F.count("value").alias("readings"), F.sum("value").alias("total"))
    )
    chains = CursorChains(pages)
    return (
        instances.select("instance_id", metric.alias("metric"))
        .join(chains.outcomes(chains.visited()), "instance_id", "left")
        .join(metric_totals, ["instance_id", "metric"], "left")
        .fillna({"outcome": "broken", "pages": 0, "samples": 0, "readings": 0})
        .select(
            "instance_id", "metric", "outcome", "pages", "samples", "readings", "total"
        )
    )

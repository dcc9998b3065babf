"""Streaming jobs that maintain availability, outage and alert burst tables.

`sources` is read once when a job starts, so restart a running job when instances are added.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from opsloom.functions.times import HOUR_MS, millis_to_day, millis_to_time
from opsloom.network.alerts import has_severity
from opsloom.network.inventory import HOST_STATUS, resolve_instances
from opsloom.network.kpis import availability, aggregate_availability
from opsloom.network.outages import find_outages
from opsloom.network.samples import SAMPLE_ORDER, get_status_samples
from opsloom.operators.intervals import merge_close_spans
from opsloom.operators.joins import SizeAwareJoinSide, lookup
from opsloom.operators.projection import project
from opsloom.session import cached, stage
from opsloom.sinks.definition import TableDefinition
from opsloom.sinks.merging import read_matching_rows, unseen
from opsloom.sinks.table import LoadId, Table
from opsloom.streaming.runner import start

_STATUS_INPUT_COLUMNS = ("page_id", "instance_id", "times", "cells")
_DAY_KEY = ["device_id", "day"]
_DAILY_AVAILABILITY_SCHEMA = "device_id bigint, day date, samples bigint, down_samples bigint, availability double"
# Outages and bursts are partitioned by their end date.
_OUTAGE_KEY = ["page_id", "position", "day"]
_OUTAGES = (
    "page_id bigint, position int, device_id bigint, down_at timestamp_ntz, up_at timestamp_ntz, "
    "is_open boolean, time_ms bigint, day date"
)
_BURST_KEY = ["device_id", "first_at", "day"]
_BURSTS = (
    "device_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, alerts bigint, "
    "critical_alerts bigint, day date"
)


def keep_daily_availability(
    pages: DataFrame, sources: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily availability per device. Late pages are added to their event dates' totals."""
    table.create(
        TableDefinition(
            StructType.fromDDL(_DAILY_AVAILABILITY_SCHEMA), _DAY_KEY, partition="day"
        )
    )
    status_instances = stage(resolve_instances(sources, HOST_STATUS))

    def merge_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(availability(batch_df, status_instances, period="day")) as daily_df:
            existing_df = read_matching_rows(table, daily_df, _DAY_KEY)
            table.merge(
                aggregate_availability(existing_df.unionByName(daily_df), _DAY_KEY),
                load_id,
            )

    return start(pages.select(*_STATUS_INPUT_COLUMNS), table, merge_batch, interval)


def keep_outages(
    pages: DataFrame, sources: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Maintain outages per device, retracting any that a late page splits or extends.

    Status samples are stored in `<table>_samples`. For each device in a batch, only the
    outages that had not ended before its earliest new sample are recomputed.
    """
    table.create(
        TableDefinition(StructType.fromDDL(_OUTAGES), _OUTAGE_KEY, partition="day")
    )
    status_instances = SizeAwareJoinSide(
        resolve_instances(sources, HOST_STATUS), "instance_id"
    )
    samples_table = table.companion("samples")
    sort_key = F.struct(*SAMPLE_ORDER)

    def get_earliest_per_device(df: DataFrame) -> DataFrame:
        return df.groupBy("device_id").agg(F.min("since").alias("since"))

    def recompute_outages(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(
            get_status_samples(batch_df, status_instances).drop("source_name")
        ) as new_samples:
            dated_samples = new_samples.withColumn(
                "day", millis_to_day(F.col("time_ms"))
            )
            samples_table.create(
                TableDefinition(dated_samples.schema, partition="day")
            ).append(dated_samples, load_id)
            first_new_samples = get_earliest_per_device(
                project(new_samples, "device_id", since=sort_key)
            )
            recent_outages = _read_from_earliest_day(table, dated_samples)
            stale_outages = lookup(
                recent_outages, first_new_samples, ["device_id"], "inner"
            ).filter(
                F.col("is_open")
                | (F.col("up_at") >= millis_to_time(F.col("since.time_ms")))
            )
            recompute_bounds = get_earliest_per_device(
                first_new_samples.union(
                    project(stale_outages, "device_id", since=sort_key)
                )
            )
            with cached(recompute_bounds):
                start_days = project(
                    recompute_bounds, day=millis_to_day(F.col("since.time_ms"))
                )
                samples = lookup(
                    _read_from_earliest_day(samples_table, start_days),
                    recompute_bounds,
                    ["device_id"],
                    "inner",
                )
                samples = samples.filter(sort_key >= F.col("since")).drop("since")
                updated_outages = find_outages(
                    samples.withColumn("slice_ms", F.lit(HOUR_MS))
                )
                end_day = F.when(F.col("is_open"), date.max).otherwise(
                    F.col("up_at").cast("date")
                )
                table.merge(
                    updated_outages.withColumn("day", end_day),
                    load_id,
                    deleted=stale_outages,
                )

    return start(
        pages.select(*_STATUS_INPUT_COLUMNS), table, recompute_outages, interval
    )


def stream_alert_bursts(
    alerts: DataFrame,
    table: Table,
    gap: timedelta = timedelta(seconds=600),
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each device's alerts into bursts of any size, with at most `gap` between alerts.

    Each new alert forms a single-alert burst that is merged with nearby stored bursts, so old
    alerts are not reread. Only their IDs are stored, in `<table>_alerts`, to drop redeliveries.
    """
    table.create(
        TableDefinition(StructType.fromDDL(_BURSTS), _BURST_KEY, partition="day")
    )
    alerts = alerts.withColumn("day", F.col("ts").cast("date"))
    id_schema = alerts.select("alert_id", "day").schema
    alert_ids_table = table.companion("alerts")
    alert_ids_table.create(TableDefinition(id_schema, id_schema.names, partition="day"))

    def merge_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df.distinct()) as deduplicated_df, cached(
            unseen(alert_ids_table, deduplicated_df)
        ) as new_alerts:
            single_alert_bursts = project(
                new_alerts,
                "device_id",
                first_at=F.col("ts"),
                last_at=F.col("ts"),
                alerts=F.lit(1),
                critical_alerts=has_severity("critical").cast("int"),
            )
            time_bounds = new_alerts.groupBy("device_id").agg(
                (F.min("ts") - F.lit(gap)).alias("earliest"),
                (F.max("ts") + F.lit(gap)).alias("latest"),
            )
            recent_bursts = _read_from_earliest_day(
                table, project(time_bounds, day=F.col("earliest").cast("date"))
            )
            nearby_bursts = lookup(
                recent_bursts, time_bounds, ["device_id"], "inner"
            ).filter("last_at >= earliest AND first_at <= latest")
            spans = single_alert_bursts.union(
                nearby_bursts.select(single_alert_bursts.columns)
            )
            sum_columns = ["alerts", "critical_alerts"]
            bursts = merge_close_spans(
                spans, ["device_id"], "first_at", "last_at", gap, sum_columns
            )
            # Write the alert IDs last so that a retried batch treats the same alerts as new.
            table.merge(
                bursts.withColumn("day", F.col("last_at").cast("date")),
                load_id,
                deleted=nearby_bursts,
            )
            alert_ids_table.append(new_alerts, load_id)

    return start(alerts, table, merge_batch, interval)


def _read_from_earliest_day(table: Table, df: DataFrame) -> DataFrame:
    """Read the partitions of `table` on or after the earliest `day` in `df`."""
    (min_day,) = df.agg(F.min("day")).first()
    return table.read(
        lambda existing_df: existing_df.filter(F.col("day") >= F.lit(min_day))
    )

"""Correlate outages, alerts and tasks into incidents, each with a likely root cause.

Devices occasionally fail independently. Those that have repeatedly failed together form a group
(see `cofailure`), and each time enough of a group goes down counts as one incident. Shared faults
with no such history are detected in the remaining outages, when more of a customer's devices go
down within a few hours than its baseline rate explains. Outages are never compared pairwise.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsloom.functions.times import time_bucket, time_to_micros
from opsloom.network.cofailure import find_failure_groups, surprise
from opsloom.network.inventory import with_customer
from opsloom.network.outages import find_outages
from opsloom.operators.intervals import as_of_join, merge_close_spans
from opsloom.operators.joins import lookup
from opsloom.operators.projection import project
from opsloom.session import stage

_EPISODE_KEY = ["device_id", "down_at"]


@dataclass(frozen=True)
class IncidentRules:
    """Thresholds for correlating outages, alerts and tasks into incidents.

    A device's outages at most `recovery` apart are one episode. Episodes are counted in windows of
    length `window`, which should cover the polling interval. A window is a shared fault if at least
    `min_devices` go down in it and its count would occur by chance less than once in
    e ** `min_surprise` windows. Alerts and tasks match an episode within `margin` on either side.

    Devices form a group after `min_faults` co-failures at one of `grains`. A group fault requires
    at least `min_group_share` of the members to go down within that grain.
    """

    recovery: timedelta = timedelta(hours=1)
    window: timedelta = timedelta(hours=6)
    min_devices: int = 3
    min_surprise: float = 7.0
    margin: timedelta = timedelta(hours=6)
    grains: tuple[timedelta, ...] = (timedelta(minutes=30), timedelta(hours=6))
    min_faults: int = 4
    min_group_share: float = 0.3


def incident_members(
    status: DataFrame,
    devices: DataFrame,
    alerts: DataFrame,
    tasks: DataFrame,
    rules: IncidentRules = IncidentRules(),
) -> DataFrame:
    """Return each device episode with its `incident_id` and its outage, alert and task counts.

    `tasks` has a `device_id` and an `opened_at` per task. Episodes that start in a shared fault
    share an incident; the others each get their own. An alert or task matches at most one episode.
    """
    outages = project(find_outages(status), *_EPISODE_KEY, "up_at", outages=F.lit(1))
    merged = merge_close_spans(
        outages, ["device_id"], "down_at", "up_at", rules.recovery, ["outages"]
    )
    episodes = stage(with_customer(merged, devices))
    groups = find_failure_groups(
        episodes, rules.grains, rules.min_faults, rules.min_surprise
    )
    classified = stage(
        _assign_group_faults(stage(episodes.join(groups, "device_id", "left")), rules)
    )
    has_incident = F.col("incident_id").isNotNull()
    unassigned = classified.filter(~has_incident).drop("incident_id", "surprise")
    standalone_id = F.concat_ws("/", F.lit("device"), *_EPISODE_KEY)
    return (
        classified.filter(has_incident)
        .unionByName(
            _assign_customer_faults(
                unassigned, _count_observed_buckets(episodes, rules), rules
            )
        )
        .join(_aggregate_evidence(episodes, alerts, tasks, rules), _EPISODE_KEY, "left")
        .fillna(0, ["alerts", "tasks"])
        .withColumn("incident_id", F.coalesce("incident_id", standalone_id))
        .drop("members", "grain")
    )


def _count_observed_buckets(episodes: DataFrame, rules: IncidentRules) -> int:
    bucket = time_bucket(F.col("down_at"), rules.window / 2)
    return episodes.agg(F.max(bucket) - F.min(bucket) + 1).first()[0] or 1


def _assign_group_faults(episodes: DataFrame, rules: IncidentRules) -> DataFrame:
    bucket = F.floor(2 * time_to_micros(F.col("down_at")) / F.col("grain"))
    min_devices = F.greatest(F.col("members") * rules.min_group_share, F.lit(2))
    is_fault = F.col("seen") >= min_devices
    return _assign_faults(
        episodes, "group", ["group", "members"], bucket, is_fault, F.lit(None)
    )


def _assign_customer_faults(
    episodes: DataFrame, num_buckets: int, rules: IncidentRules
) -> DataFrame:
    bucket = time_bucket(F.col("down_at"), rules.window / 2)
    observed = F.col("seen")
    expected = 2 * F.col("in_all_cells") / num_buckets
    is_fault = (observed >= rules.min_devices) & (
        surprise(observed, expected) >= rules.min_surprise
    )
    return _assign_faults(
        episodes, "shared", ["customer_code"], bucket, is_fault, expected
    )


def _assign_faults(
    episodes: DataFrame,
    kind: str,
    keys: list[str],
    bucket: Column,
    is_fault: Column,
    expected: Column,
) -> DataFrame:
    """Add the `incident_id` and `surprise` of the fault in which an episode starts, if any.

    Sliding windows span two time buckets and overlap so that faults on a boundary are not missed.
    `is_fault` can reference `seen`, the count of failing devices per `keys` and window; `expected`
    is the baseline count, if known. Each partition by `keys` holds one row per time bucket.
    """
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy("cell")
    index = F.col("cell")
    expected = expected.cast("double")
    trailing_window = ordered_window.rangeBetween(-1, 0)
    score = F.when(is_fault & expected.isNotNull(), surprise(F.col("seen"), expected))
    episodes = episodes.withColumn("cell", bucket)
    faults = (
        episodes.dropna(subset=keys)
        .groupBy(*keys, "cell")
        .agg(F.count_distinct("device_id").alias("devices"))
        .withColumn("in_all_cells", F.sum("devices").over(key_window))
        .withColumn("seen", F.sum("devices").over(ordered_window.rangeBetween(0, 1)))
        .withColumn("in_fault", F.bool_or(is_fault).over(trailing_window))
        .withColumn("surprise", F.max(score).over(trailing_window))
        .filter(
            F.col("in_fault") & (F.col("devices") > F.coalesce(expected / 2, F.lit(0)))
        )
        .withColumn(
            "start",
            F.when(~F.lag(index).over(ordered_window).eqNullSafe(index - 1), index),
        )
        .withColumn("start", F.max("start").over(ordered_window))
        .withColumn("incident_id", F.concat_ws("/", F.lit(kind), keys[0], "start"))
        .select(keys[0], "cell", "surprise", "incident_id")
    )
    return lookup(episodes, faults, [keys[0], "cell"]).drop("cell")


def _aggregate_evidence(
    episodes: DataFrame, alerts: DataFrame, tasks: DataFrame, rules: IncidentRules
) -> DataFrame:
    distinct_alerts = (
        alerts.select("alert_id", "device_id", "ts").distinct().drop("alert_id")
    )
    events = distinct_alerts.withColumn("is_alert", F.lit(True)).unionByName(
        project(tasks, "device_id", ts=F.col("opened_at"), is_alert=F.lit(False))
    )
    margin = F.lit(rules.margin)
    windows = project(
        episodes, *_EPISODE_KEY, "up_at", from_at=F.col("down_at") - margin
    )
    event_counts = events.groupBy(*events.columns).count()
    return (
        as_of_join(event_counts, windows, ["device_id"], "ts", "from_at")
        .filter(F.col("ts") <= F.col("latest.up_at") + margin)
        .groupBy("device_id", "latest.down_at")
        .agg(
            F.sum(F.when(F.col("is_alert"), F.col("count"))).alias("alerts"),
            F.sum(F.when(~F.col("is_alert"), F.col("count"))).alias("tasks"),
            F.min(F.when(F.col("is_alert"), F.col("ts"))).alias("first_alert_at"),
        )
    )


def summarize_incidents(members: DataFrame) -> DataFrame:
    """Return one row per incident, taking the first device to go down as the likely root cause.

    Ties are broken by the earliest alert. If several `customers` are affected, `customer_code` is
    that of the root cause device.
    """
    alerted_at = F.col("first_alert_at")
    sort_key = F.struct("down_at", alerted_at.isNull(), alerted_at, "device_id")
    return members.groupBy("incident_id").agg(
        F.min_by("customer_code", sort_key).alias("customer_code"),
        F.count_distinct("customer_code").alias("customers"),
        F.min("down_at").alias("started_at"),
        F.max("up_at").alias("ended_at"),
        F.min_by("device_id", sort_key).alias("first_cause_device_id"),
        F.count_distinct("device_id").alias("devices"),
        *[F.sum(name).alias(name) for name in ("outages", "alerts", "tasks")],
        F.max("surprise").alias("surprise"),
    )

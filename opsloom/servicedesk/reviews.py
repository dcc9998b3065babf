"""Monthly service review combining each customer's monitoring and ticket metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsloom.functions.numbers import percent
from opsloom.network.inventory import with_customer
from opsloom.network.kpis import percent_up
from opsloom.operators.projection import project, union_by_name
from opsloom.servicedesk.records import (
    CLOSED_STATE,
    KEY,
    get_current_records,
    parse_pair_timestamp,
    value,
)
from opsloom.servicedesk.slas import final_breach_flag
from opsloom.servicedesk.tasks import match_tasks_to_devices
from opsloom.session import stage

_COUNT_COLUMNS = ("alerts", "tasks_opened", "tasks_closed", "timers")


def service_review(
    availability: DataFrame,
    devices: DataFrame,
    alerts: DataFrame,
    task_records: DataFrame,
    sla_records: DataFrame,
) -> DataFrame:
    """Report availability, alerts, tasks, completed SLAs and attainment per customer and UTC month.

    `availability` holds monthly sample counts per device. Tasks are attributed to a customer through
    the device they reference, and SLA timers through their task. Unmatched rows are grouped under
    a null customer.
    """

    def to_monthly_events(
        df: DataFrame, time_column: str, count_column: str, *measures: str
    ) -> DataFrame:
        month = F.trunc(F.col(time_column).cast("date"), "month")
        dated_rows = df.filter(F.col(time_column).isNotNull())
        return project(
            dated_rows,
            "device_id",
            *measures,
            month_start=month,
            **{count_column: F.lit(1)},
        )

    closed_at = F.when(
        value("state") == CLOSED_STATE, parse_pair_timestamp("closed_at")
    )
    tasks = stage(
        match_tasks_to_devices(
            task_records,
            devices,
            opened=parse_pair_timestamp("opened_at"),
            closed=closed_at,
        )
    )
    sla_met = (~final_breach_flag()).cast("int")
    timers = get_current_records(
        sla_records,
        task=value("task"),
        ended=parse_pair_timestamp("end_time"),
        met=sla_met,
    )
    completed_timers = (
        timers.filter("met IS NOT NULL").drop(KEY).withColumnRenamed("task", KEY)
    )
    events = union_by_name(
        availability,
        to_monthly_events(
            alerts.select("alert_id", "device_id", "ts").distinct(), "ts", "alerts"
        ),
        to_monthly_events(tasks, "opened", "tasks_opened"),
        to_monthly_events(tasks, "closed", "tasks_closed"),
        to_monthly_events(
            completed_timers.join(tasks, KEY, "left"), "ended", "timers", "met"
        ),
    )
    sums = [
        F.sum(name).alias(name)
        for name in (*_COUNT_COLUMNS, "met", "samples", "down_samples")
    ]
    return (
        with_customer(events.groupBy("device_id", "month_start").agg(*sums), devices)
        .groupBy("customer_code", "month_start")
        .agg(
            percent_up().alias("availability"),
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS],
            percent(F.sum("met"), F.sum("timers")).alias("attainment"),
        )
    )

"""Reports on SLA timers."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsloom.functions.numbers import percent
from opsloom.functions.text import blank_to_null
from opsloom.functions.times import (
    local_day,
    seconds_between,
    time_literal,
    utc_to_local,
)
from opsloom.operators.joins import lookup
from opsloom.servicedesk.records import (
    KEY,
    get_current_records,
    display,
    group_name,
    parse_pair_timestamp,
    value,
)


def final_breach_flag() -> Column:
    """Return whether a completed timer breached, or null for other stages or an invalid flag."""
    flag = value("has_breached")
    return F.when(
        (value("stage") == "completed") & flag.isin("true", "false"), flag == "true"
    )


def _get_current_timers(sla_records: DataFrame, **columns: Column) -> DataFrame:
    sla_name = blank_to_null(display("sla"))
    return get_current_records(
        sla_records, task=value("task"), sla_name=sla_name, **columns
    )


def _with_current_task(
    timers: DataFrame, task_records: DataFrame, **columns: Column
) -> DataFrame:
    tasks = get_current_records(task_records, **columns).withColumnRenamed(KEY, "task")
    return lookup(timers, tasks, ["task"])


def sla_attainment(sla_records: DataFrame, task_records: DataFrame) -> DataFrame:
    """Compute the percentage of completed SLAs met per month (Sydney time), group and SLA name."""
    timers = _get_current_timers(
        sla_records, outcome=final_breach_flag(), ended=parse_pair_timestamp("end_time")
    )
    completed_timers = timers.dropna(subset=["outcome", "ended"])
    month = F.trunc(local_day(F.col("ended")), "month").alias("month_start")
    return (
        _with_current_task(
            completed_timers, task_records, assignment_group=group_name()
        )
        .groupBy(month, "assignment_group", "sla_name")
        .agg(F.count("*").alias("timers"), F.count_if("outcome").alias("breached"))
        .withColumn(
            "attainment", percent(F.col("timers") - F.col("breached"), F.col("timers"))
        )
    )


def overdue_slas(
    sla_records: DataFrame,
    task_records: DataFrame,
    run_at: datetime,
    notice_period: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Return in-progress timers due before `run_at + notice_period`, joined to their tasks."""
    due_at = F.col("due")
    timers = _get_current_timers(
        sla_records, stage=value("stage"), due=parse_pair_timestamp("planned_end_time")
    )
    due_timers = timers.filter(
        (F.col("stage") == "in_progress")
        & (due_at < time_literal(run_at + notice_period))
    )
    task_columns = {
        "task_number": blank_to_null(value("number")),
        "task_state": blank_to_null(value("state")),
        "assignment_group": group_name(),
    }
    return _with_current_task(due_timers, task_records, **task_columns).select(
        KEY,
        "sla_name",
        utc_to_local(due_at).alias("due_aest"),
        seconds_between(due_at, time_literal(run_at)).alias("overdue_seconds"),
        *task_columns,
    )

"""Task reports: history, backlog, resolution times, reassignments and hierarchy."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsloom.functions.text import blank_to_null
from opsloom.functions.times import (
    business_seconds,
    local_day,
    seconds_between,
    time_bucket,
    time_literal,
)
from opsloom.operators.graphs import resolve_roots
from opsloom.operators.intervals import as_of_join
from opsloom.operators.joins import lookup
from opsloom.operators.projection import project
from opsloom.operators.ranks import exact_quantiles, with_global_row_index
from opsloom.operators.timeline import Timeline
from opsloom.servicedesk.records import (
    CLOSED_STATE,
    CREATED,
    KEY,
    OPEN_STATES,
    get_current_records,
    display,
    group_name,
    get_record_versions,
    parse_pair_timestamp,
    value,
)
from opsloom.session import stage

# Number of records per page in a full extract.
PAGE_SIZE = 20_000
# State codes for resolved and closed tasks. The ended states also include cancelled.
_RESOLVED_STATES = ("6", CLOSED_STATE)
_ENDED_STATES = (*_RESOLVED_STATES, "8")


def _task_timeline() -> Timeline:
    """Build a timeline of task versions, bucketed by day (at most 86,400 per task and bucket)."""
    return Timeline(
        [KEY], ["updated_at"], time_bucket(F.col("updated_at"), timedelta(days=1))
    )


def _tracked_columns() -> dict[str, Column]:
    return {
        "state": blank_to_null(value("state")),
        "priority": blank_to_null(value("priority")),
        "assignment_group": group_name(),
        "assigned_to": blank_to_null(value("assigned_to")),
    }


def task_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each task's state, priority, group and assignee."""
    tracked_columns = _tracked_columns()
    periods = _task_timeline().periods(
        get_record_versions(records, **tracked_columns), list(tracked_columns)
    )
    return periods.select(
        KEY,
        F.col("updated_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        *tracked_columns,
        seconds_between(F.col("updated_at"), F.col("next_at")).alias("seconds"),
    )


def task_lifecycle(
    records: DataFrame, sla_records: DataFrame, run_at: datetime
) -> DataFrame:
    """Summarise each task's latest values, milestones, time per open state and SLA outcome.

    Each version is valid until the next one, and the latest version until `run_at`.
    """
    updated_at = F.col("updated_at")
    state = F.col("state")
    previous = F.col("before")
    versions = _task_timeline().scan(
        get_record_versions(
            records, **_tracked_columns(), opened_at=parse_pair_timestamp("opened_at")
        ),
        behind={
            "before": lambda window: F.lag(F.struct(updated_at, state)).over(window)
        },
    )
    state_by_metric = dict(
        zip(("new_seconds", "working_seconds", "hold_seconds"), OPEN_STATES)
    )
    latest_columns = ("state", "priority", "assignment_group", "opened_at")

    def seconds_in_state(code: str, version: Column, valid_to: Column) -> Column:
        duration = F.greatest(
            seconds_between(version["updated_at"], valid_to), F.lit(0)
        )
        return F.when(version["state"] == code, duration).otherwise(0)

    lifecycles = versions.groupBy(KEY).agg(
        F.max(F.struct(updated_at, *latest_columns)).alias("last"),
        F.min(F.when(F.col("assigned_to").isNotNull(), updated_at)).alias(
            "assigned_at"
        ),
        F.min(F.when(state.isin(*_RESOLVED_STATES), updated_at)).alias("resolved_at"),
        F.count_if(
            state.isin(*OPEN_STATES) & previous["state"].isin(*_ENDED_STATES)
        ).alias("reopenings"),
        *[
            F.sum(seconds_in_state(code, previous, updated_at)).alias(name)
            for name, code in state_by_metric.items()
        ],
    )
    sla_counts = (
        get_current_records(
            sla_records, task=value("task"), breached=value("has_breached") == "true"
        )
        .groupBy(F.col("task").alias(KEY))
        .agg(
            F.count("*").alias("timers"),
            F.count_if("breached").alias("breached_timers"),
        )
    )
    latest, now = F.col("last"), time_literal(run_at)
    return lifecycles.join(sla_counts, KEY, "left").select(
        KEY,
        *[f"last.{name}" for name in latest_columns],
        *("assigned_at", "resolved_at", "reopenings"),
        *[
            (F.col(name) + seconds_in_state(code, latest, now)).alias(name)
            for name, code in state_by_metric.items()
        ],
        *[
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("timers", "breached_timers")
        ],
    )


def task_reassignments(records: DataFrame) -> DataFrame:
    """Count reassignments, distinct tasks and returns to an earlier group for each group pair."""
    versions = get_record_versions(records, to_group=group_name()).dropna(
        subset=["to_group"]
    )
    assignments = _task_timeline().periods(versions, ["to_group"])
    per_task = assignments.groupBy(
        KEY, F.col("previous.to_group").alias("from_group"), "to_group"
    ).agg(F.count("*").alias("moves"), F.min("updated_at").alias("first_at"))
    # Every assignment to a group after the first is a return. The window has one row per source group.
    is_first = F.col("first_at") == F.min("first_at").over(
        Window.partitionBy(KEY, "to_group")
    )
    return (
        per_task.withColumn("returns", F.col("moves") - is_first.cast("int"))
        .filter(F.col("from_group").isNotNull())
        .groupBy("from_group", "to_group")
        .agg(
            F.sum("moves").alias("moves"),
            F.count("*").alias("tasks"),
            F.sum("returns").alias("returns"),
        )
    )


def compute_daily_backlog(
    records: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count opened tasks, closed tasks and end-of-day backlog per group and Sydney date."""
    tasks = get_current_records(
        records,
        assignment_group=group_name(),
        opened=parse_pair_timestamp("opened_at"),
        closed=parse_pair_timestamp("closed_at"),
    ).filter(F.coalesce("closed", "opened") >= F.col("opened"))
    # Clamp out-of-range events to the day before or the day after the date range.
    lower_bound = F.lit(start_date - timedelta(days=1))
    upper_bound = F.lit(end_date + timedelta(days=1))
    day = F.least(F.greatest(local_day(F.col("at")), lower_bound), upper_bound)
    daily_counts = (
        tasks.unpivot("assignment_group", ["opened", "closed"], "event", "at")
        .filter(F.col("at").isNotNull())
        .groupBy("assignment_group", day.alias("day"))
        .agg(
            *[
                F.count_if(F.col("event") == name).alias(name)
                for name in ("opened", "closed")
            ]
        )
        .groupBy("assignment_group")
        .agg(
            F.collect_list(F.struct("day", F.struct("opened", "closed"))).alias("days")
        )
        .select("assignment_group", F.map_from_entries("days").alias("counts"))
    )
    cumulative_window = Window.partitionBy("assignment_group").orderBy("day")
    return (
        daily_counts.withColumn(
            "day", F.explode(F.sequence(lower_bound, F.lit(end_date)))
        )
        .withColumn("today", F.try_element_at("counts", "day"))
        .select("assignment_group", "day", "today.*")
        .fillna(0, ["opened", "closed"])
        .withColumn(
            "backlog", F.sum(F.col("opened") - F.col("closed")).over(cumulative_window)
        )
        .filter(F.col("day") > lower_bound)
    )


def compute_resolution_times(records: DataFrame) -> DataFrame:
    """Summarise elapsed and business-hours durations of closed tasks per group and priority."""
    keys = ["assignment_group", "priority"]
    opened = F.col("opened")
    closed = F.col("closed")
    tasks = get_current_records(
        records,
        assignment_group=group_name(),
        priority=blank_to_null(value("priority")),
        state=value("state"),
        opened=parse_pair_timestamp("opened_at"),
        closed=parse_pair_timestamp("closed_at"),
    ).filter((F.col("state") == CLOSED_STATE) & (closed >= opened))
    durations = stage(
        project(
            tasks,
            *keys,
            elapsed=seconds_between(opened, closed),
            business=business_seconds(opened, closed),
        )
    )
    means = durations.groupBy(*keys).agg(
        F.avg("elapsed").alias("mean_seconds"),
        F.avg("business").alias("mean_business_seconds"),
    )
    quantiles = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    elapsed_quantiles = exact_quantiles(durations, keys, "elapsed", quantiles)
    return lookup(means, elapsed_quantiles, keys, match_nulls=True).select(
        *keys,
        F.col("n").alias("tasks"),
        "mean_seconds",
        *quantiles,
        "mean_business_seconds",
    )


def task_hierarchy(records: DataFrame) -> DataFrame:
    """Return each task's root, depth and tree size. All three are null for tasks in a cycle."""
    tasks = get_current_records(records, parent=value("parent")).withColumnRenamed(
        KEY, "node"
    )
    resolved = resolve_roots(tasks)
    tree_sizes = resolved.groupBy("root").agg(F.count("*").alias("family_size"))
    return project(
        lookup(resolved, tree_sizes, ["root"]),
        sys_id=F.col("node"),
        root_id=F.col("root"),
        depth=F.col("depth").cast("int"),
        family_size=F.col("family_size"),
        in_loop=F.col("root").isNull(),
    )


def match_tasks_to_devices(
    records: DataFrame, devices: DataFrame, **columns: Column
) -> DataFrame:
    """Return each current task's `columns` and the lowest `device_id` matched by name, if any."""
    tasks = get_current_records(
        records, display_name=blank_to_null(display("cmdb_ci")), **columns
    )
    device_lookup = devices.groupBy("display_name").agg(
        F.min("device_id").alias("device_id")
    )
    return lookup(tasks, device_lookup, ["display_name"]).select(
        KEY, "device_id", *columns
    )


def get_device_tasks(records: DataFrame, devices: DataFrame) -> DataFrame:
    """Return current tasks that have `opened_at` and a matching device (the lowest `device_id`)."""
    tasks = match_tasks_to_devices(
        records, devices, opened_at=parse_pair_timestamp("opened_at")
    )
    return tasks.filter("device_id IS NOT NULL AND opened_at IS NOT NULL")


def tasks_after_alerts(
    records: DataFrame,
    devices: DataFrame,
    alerts: DataFrame,
    lookback: timedelta = timedelta(hours=1),
) -> DataFrame:
    """As-of join each device task to its device's latest alert within `lookback` before opening."""
    tasks = get_device_tasks(records, devices)
    device_alerts = alerts.select("device_id", "ts", "alert_id")
    opened_at = F.col("opened_at")
    alert_at = F.col("latest.ts")
    is_recent = alert_at >= opened_at - F.lit(lookback)
    return project(
        as_of_join(tasks, device_alerts, ["device_id"], "opened_at", "ts"),
        *tasks.columns,
        alert_id=F.when(is_recent, F.col("latest.alert_id")),
        lag_seconds=F.when(is_recent, seconds_between(alert_at, opened_at)),
    )


def ordered_pages(records: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign each current record a row offset and a page offset, ordered by creation time."""
    current = get_current_records(records, created_at=parse_pair_timestamp(CREATED))
    indexed = with_global_row_index(
        current, [F.asc_nulls_last("created_at"), F.asc(KEY)], "row_offset"
    )
    return indexed.withColumn(
        "page_offset", F.col("row_offset") - F.col("row_offset") % page_size
    )


def ordered_page(pages: DataFrame, offset: int, limit: int) -> DataFrame:
    """Return a slice of `ordered_pages`. Stored pages are sorted, which enables file skipping."""
    return pages.filter(F.col("row_offset").between(offset, offset + limit - 1))

"""Service-desk jobs and reports."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsloom.operators.projection import union_by_name
from opsloom.plans import CUT_OFF, FIRST_DAY, RUN_AT
from opsloom.servicedesk import activity, cleaning, models, people, slas, sync, tasks
from opsloom.servicedesk.entities import TASK_SLAS, TASKS, USERS, Entity
from opsloom.sinks.table import Warehouse
from opsloom.sources.envelopes import filter_pages
from opsloom.sources.landing import read_table, read_tables


def sync_tasks(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    entity: Entity = TASKS,
    dry_run: bool = False,
) -> DataFrame:
    """Upsert the tasks changed within each poll's lookback window into table `task`."""
    records = read_table(spark, data_dir, "task_records")
    table = Warehouse(spark, output).table(entity.name)
    return sync.sync_records(records, entity, table, dry_run=dry_run)


def sync_task_slas(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    entity: Entity = TASK_SLAS,
    dry_run: bool = False,
) -> DataFrame:
    """Upsert the running and recently changed SLA timers into table `task_sla`."""
    records = read_table(spark, data_dir, "sla_records")
    table = Warehouse(spark, output).table(entity.name)
    return sync.sync_records(records, entity, table, dry_run=dry_run)


def sync_users(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    entity: Entity = USERS,
    dry_run: bool = False,
) -> DataFrame:
    """Upsert recently changed users from raw pages into table `sys_user`, inferring the schema."""
    pages = filter_pages(read_table(spark, data_dir, "api_pages"), "poll", entity.name)
    table = Warehouse(spark, output).table(entity.name)
    return sync.sync_pages(pages, entity, table, dry_run=dry_run)


def write_clustered_tasks(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    updated_week: date = date(2024, 4, 1),
    closed_day: date = date(2024, 4, 17),
) -> DataFrame:
    """Archive all deliveries in table `task_deliveries`, then query it by update week and by close date."""
    table = Warehouse(spark, output).table("task_deliveries")
    archived_df = sync.archive_deliveries(
        read_table(spark, data_dir, "task_records"), TASKS, table
    )
    updated_at = F.col("sys_updated_on_value")
    closed_at = F.col("closed_at_display_value")
    next_week_start = updated_week + timedelta(days=7)
    filters = {
        "updated_week": (updated_at >= str(updated_week))
        & (updated_at < str(next_week_start)),
        "closed_day": closed_at.startswith(f"{closed_day:%d-%m-%Y}"),
    }
    output_columns = [
        "delivery_id",
        F.col("sys_id_value").alias("sys_id"),
        updated_at,
        closed_at,
    ]
    results = [
        archived_df.filter(condition).withColumn("lookup", F.lit(name))
        for name, condition in filters.items()
    ]
    return union_by_name(*results).select("lookup", *output_columns)


def missed_task_changes(
    spark: SparkSession, data_dir: str, *, entity: Entity = TASKS
) -> DataFrame:
    """Find tasks left missing or stale by the lookback window, so they can be refetched."""
    return sync.find_missed_changes(read_table(spark, data_dir, "task_records"), entity)


def text_cleaning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much text each task field loses to truncation and stripping during the sync."""
    return cleaning.text_cleaning_loss(
        read_table(spark, data_dir, "task_records"), TASKS
    )


def parse_display_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates from the display values of each task delivery's time fields."""
    records = read_table(spark, data_dir, "task_records")
    return cleaning.parse_display_dates(records, TASKS.time_fields)


def ordered_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = tasks.PAGE_SIZE
) -> DataFrame:
    """Number all current tasks in creation order and paginate them deterministically."""
    return tasks.ordered_pages(read_table(spark, data_dir, "task_records"), page_size)


def task_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of state, priority, group and assignee to table `task_history`."""
    history = tasks.task_history(read_table(spark, data_dir, "task_records"))
    return Warehouse(spark, output).save("task_history", history)


def task_lifecycle_fact(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Write each task's milestones, time per open state and SLA outcome to `task_lifecycle`."""
    records = read_tables(spark, data_dir, "task_records", "sla_records")
    return Warehouse(spark, output).save(
        "task_lifecycle", tasks.task_lifecycle(*records, run_at)
    )


def task_backlog_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = RUN_AT.date(),
) -> DataFrame:
    """Count opened, closed and still-open tasks per group and day (Sydney time)."""
    return tasks.compute_daily_backlog(
        read_table(spark, data_dir, "task_records"), first_day, last_day
    )


def task_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closed-task resolution times per group and priority, elapsed and in Sydney business hours."""
    return tasks.compute_resolution_times(read_table(spark, data_dir, "task_records"))


def task_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise task reassignments between groups, including how often tasks are reassigned back."""
    return tasks.task_reassignments(read_table(spark, data_dir, "task_records"))


def task_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's root task and the size of its task tree."""
    return tasks.task_hierarchy(read_table(spark, data_dir, "task_records"))


def tasks_after_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each device-related task to the most recent preceding alert."""
    return tasks.tasks_after_alerts(
        *read_tables(spark, data_dir, "task_records", "devices", "alerts")
    )


def approx_active_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tasks each group worked on per day and trailing week."""
    return activity.estimate_active_tasks(read_table(spark, data_dir, "task_records"))


def sla_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of completed SLA timers that were met, per month, group and definition."""
    return slas.sla_attainment(
        *read_tables(spark, data_dir, "sla_records", "task_records")
    )


def overdue_slas(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Find running SLA timers that are past or near their deadline, joined to their tasks."""
    return slas.overdue_slas(
        *read_tables(spark, data_dir, "sla_records", "task_records"), run_at
    )


def assignee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open tasks per assignee, identifying work assigned to inactive or unknown users."""
    return people.assignee_workload(
        *read_tables(spark, data_dir, "task_records", "api_pages")
    )


def manager_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and open tasks through the management hierarchy."""
    return people.manager_rollup(
        *read_tables(spark, data_dir, "task_records", "api_pages")
    )


def sla_breach_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Train on finished SLA timers and predict the breach probability of each timer since the cut-off."""
    examples = models.build_breach_examples(
        *read_tables(spark, data_dir, "sla_records", "task_records")
    )
    return models.predict_breaches(examples, cut_off, Warehouse(spark, output))


def task_routing_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Train on closed tasks and predict the assignment group for each task opened since the cut-off."""
    examples = models.build_routing_examples(
        read_table(spark, data_dir, "task_records")
    )
    return models.predict_groups(examples, cut_off, Warehouse(spark, output))

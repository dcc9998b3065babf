"""Open task workload per assignee, with rollups over the management hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsloom.operators.graphs import compute_subtree_totals
from opsloom.operators.projection import project
from opsloom.servicedesk.entities import USERS
from opsloom.servicedesk.records import (
    KEY,
    PAGE_ARRIVAL,
    OPEN_STATES,
    UPDATED,
    to_pair_columns,
    get_current_records,
    parse_pair_timestamp,
    value,
)
from opsloom.session import stage
from opsloom.sources.envelopes import extract_valid_records, filter_pages

URGENT_PRIORITIES = ("1", "2")


def get_current_users(pages: DataFrame, *fields: str) -> DataFrame:
    """Return the latest stored values of `fields` for each `user_id` found on a valid page."""
    records = extract_valid_records(filter_pages(pages, "poll", USERS.name))
    pairs = to_pair_columns(records, [[name] for name in (KEY, UPDATED, *fields)])
    users = get_current_records(
        pairs, PAGE_ARRIVAL, **{field: value(field) for field in fields}
    )
    return users.withColumnRenamed(KEY, "user_id")


def summarize_open_tasks(task_records: DataFrame) -> DataFrame:
    """Aggregate open tasks per assignee: total count, urgent count and earliest opening time."""
    tasks = get_current_records(
        task_records,
        user_id=value("assigned_to"),
        state=value("state"),
        priority=value("priority"),
        opened_at=parse_pair_timestamp("opened_at"),
    )
    return (
        tasks.filter(F.col("state").isin(*OPEN_STATES) & (F.col("user_id") != ""))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("open_tasks"),
            F.count_if(F.col("priority").isin(*URGENT_PRIORITIES)).alias(
                "urgent_tasks"
            ),
            F.min("opened_at").alias("oldest_opened_at"),
        )
    )


def assignee_workload(task_records: DataFrame, pages: DataFrame) -> DataFrame:
    """Join `summarize_open_tasks` to each assignee's status: `active`, `inactive` or `unknown`."""
    status = F.when(F.col("active") == "true", "active").otherwise("inactive")
    users = project(
        get_current_users(pages, "user_name", "active"),
        "user_id",
        "user_name",
        user_status=status,
    )
    return users.join(summarize_open_tasks(task_records), "user_id", "right").fillna(
        "unknown", "user_status"
    )


def manager_rollup(task_records: DataFrame, pages: DataFrame) -> DataFrame:
    """Count each user's direct and total reports, and the open tasks across their whole team."""
    user_workload = get_current_users(pages, "manager").join(
        summarize_open_tasks(task_records), "user_id", "left"
    )
    nodes = stage(
        project(
            user_workload,
            node=F.col("user_id"),
            parent=F.nullif("manager", "user_id"),
            people=F.lit(1).cast("long"),
            tasks=F.coalesce("open_tasks", F.lit(0)),
        )
    )
    direct_report_counts = nodes.groupBy(F.col("parent").alias("node")).count()
    return project(
        compute_subtree_totals(nodes, ["people", "tasks"]).join(
            direct_report_counts, "node", "left"
        ),
        user_id=F.col("node"),
        direct_reports=F.coalesce("count", F.lit(0)),
        all_reports=F.col("people") - 1,
        team_open_tasks=F.col("tasks"),
    )

"""Approximate distinct task counts per assignment group, using mergeable theta sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsloom.functions.numbers import SKETCH_BITS, distinct_sketch
from opsloom.operators.projection import project
from opsloom.servicedesk.records import (
    KEY,
    UPDATED,
    group_name,
    parse_pair_timestamp,
    value,
)


def estimate_active_tasks(records: DataFrame) -> DataFrame:
    """Count deliveries and estimate daily and rolling 7-day distinct tasks per group and UTC day.

    The 7-day estimate unions the daily sketches, so records are read and shuffled only once.
    """
    day = parse_pair_timestamp(UPDATED).cast("date")
    week_window = (
        Window.partitionBy("assignment_group")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-6, 0)
    )
    daily_sketches = (
        records.filter((value(KEY) != "") & day.isNotNull())
        .groupBy(group_name().alias("assignment_group"), day.alias("day"))
        .agg(
            F.count("*").alias("deliveries"),
            distinct_sketch(value(KEY)).alias("sketch"),
        )
    )
    return project(
        daily_sketches,
        "assignment_group",
        "day",
        "deliveries",
        tasks_day=F.theta_sketch_estimate("sketch"),
        tasks_week=F.theta_sketch_estimate(
            F.theta_union_agg("sketch", SKETCH_BITS).over(week_window)
        ),
    )

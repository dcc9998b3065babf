"""Read service-desk deliveries as flattened rows of raw values for the loaders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsloom.functions.times import time_literal
from opsloom.operators.projection import project
from opsloom.servicedesk.records import get_pair_fields, value
from opsloom.sources.landing import read_table


def read_sla_batches(
    spark: SparkSession, data_dir: str, cut_off: datetime, *fields: str
) -> tuple[DataFrame, DataFrame]:
    """Return `fields` of the SLA deliveries in two batches: polled before `cut_off`, and at or after it."""
    records = read_table(spark, data_dir, "sla_records")
    raw_values = {field: value(field) for field in get_pair_fields(records)}
    flat_df = project(records, "delivery_id", "polled_at", **raw_values)
    is_before_cut_off = F.col("polled_at") < time_literal(cut_off)
    return flat_df.filter(is_before_cut_off).select(*fields), flat_df.filter(
        ~is_before_cut_off
    ).select(*fields)

"""Job card dimension with validated customers and dimension codes, plus job reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsloom.finance.companies import COMPANIES, Company, filter_sources
from opsloom.finance.staging import (
    current_versions,
    get_latest_versions,
    split_modified_at,
    parse_version_timestamps,
)
from opsloom.functions.text import NOT_AVAILABLE, blank_to_null, fill_not_available
from opsloom.operators.graphs import connected_components
from opsloom.operators.joins import left_join_skewed, lookup

JOB_KEY = "job_no"

# Staging columns that reference a customer, and the dimension each code column is validated against.
CUSTOMER_COLUMNS = ("bill_to_customer_no", "sell_to_customer_no")
CODE_COLUMNS = {
    "global_dimension_1_code": "ENTITY",
    "global_dimension_2_code": "DIVISION",
}

# Maps registry and staging column names to dimension column names.
DIMENSION_COLUMN_MAPPING = {
    "task_guid": "job_identifier",
    "company": "source_origin",
    "job_no": "source_code",
    "description": "job_description",
    "bill_to_customer_no": "bill_to_customer_number",
    "sell_to_customer_no": "sell_to_customer_number",
    "global_dimension_1_code": "company_code",
    "global_dimension_2_code": "division_code",
    "status": "job_status",
    "creation_date": "created_at",
    "ending_date": "ended_at",
    "system_modified_at": "last_modified_at",
}
NULL_IF_BLANK = ("job_description", "job_status", "created_at", "ended_at")


def get_current_job_cards(staged: DataFrame) -> DataFrame:
    """Return the versions with both the latest change time and load time per company and job."""
    return current_versions(parse_version_timestamps(staged, JOB_KEY), JOB_KEY)


def validate_customer_numbers(
    cards: DataFrame, key_registry: DataFrame, companies: Sequence[Company] = COMPANIES
) -> DataFrame:
    """Replace each customer number that the card's company does not register by 'Not Available'."""
    customers = filter_sources(key_registry, "customer", companies)
    customers = customers.select("company", "key_no").distinct()
    for column in CUSTOMER_COLUMNS:
        customer_lookup = customers.withColumn(column, F.col("key_no"))
        cards = lookup(cards, customer_lookup, ["company", column])
        cards = cards.withColumn(column, fill_not_available(F.col("key_no"))).drop(
            "key_no"
        )
    return cards


def validate_dimension_codes(cards: DataFrame, dimension_codes: DataFrame) -> DataFrame:
    """Replace each finance code that is not listed under its own dimension by 'Not Available'."""
    for column, dimension in CODE_COLUMNS.items():
        codes = dimension_codes.filter(F.col("dimension_code") == dimension)
        code_lookup = codes.select("code").distinct().withColumn(column, F.col("code"))
        cards = lookup(cards, code_lookup, [column])
        cards = cards.withColumn(column, fill_not_available(F.col("code"))).drop("code")
    return cards


def join_registry_to_job_cards(
    key_registry: DataFrame, cards: DataFrame, companies: Sequence[Company] = COMPANIES
) -> DataFrame:
    """Left join the distinct registered jobs of `companies` to their job cards."""
    entries = filter_sources(key_registry, "job", companies).withColumnRenamed(
        "key_no", JOB_KEY
    )
    jobs = entries.select("company", JOB_KEY, "task_guid").distinct()
    return left_join_skewed(jobs, cards, ["company", JOB_KEY])


def rename_and_tag(
    jobs: DataFrame, companies: Sequence[Company] = COMPANIES
) -> DataFrame:
    """Map companies to origin labels, then select and rename per `DIMENSION_COLUMN_MAPPING`."""
    origins = {company.name: company.origin for company in companies if company.origin}
    tagged = jobs.replace(origins, subset=["company"])
    return tagged.select(
        *[F.col(old).alias(new) for old, new in DIMENSION_COLUMN_MAPPING.items()]
    )


def build_job_card_dimension(
    key_registry: DataFrame,
    staged: DataFrame,
    dimension_codes: DataFrame,
    companies: Sequence[Company] = COMPANIES,
) -> DataFrame:
    """Build the dimension from registered jobs and their current job cards.

    Rows are deduplicated before blanks are converted to null, so duplicates may remain.
    """
    cards = validate_customer_numbers(
        get_current_job_cards(staged), key_registry, companies
    )
    cards = validate_dimension_codes(cards, dimension_codes)
    jobs = join_registry_to_job_cards(key_registry, cards, companies)
    jobs = jobs.fillna(NOT_AVAILABLE, [*CUSTOMER_COLUMNS, *CODE_COLUMNS])
    modified_at, utc_offset = split_modified_at(F.col("last_modified_at"))
    return (
        rename_and_tag(jobs, companies)
        .distinct()
        .withColumns(
            {name: blank_to_null(F.col(name), spaces=True) for name in NULL_IF_BLANK}
        )
        .withColumns(
            {"last_modified_at": modified_at, "last_modified_utc_offset": utc_offset}
        )
    )


def get_latest_job_cards(staged: DataFrame) -> DataFrame:
    """Return exactly one latest version per job, even if an old version was reloaded."""
    latest = get_latest_versions(parse_version_timestamps(staged, JOB_KEY), JOB_KEY)
    attributes = latest.drop(
        "company", JOB_KEY, "system_modified_at", "adf_run_time"
    ).columns
    return latest.select("company", JOB_KEY, *attributes)


def roll_up_job_cards(staged: DataFrame, dimension_codes: DataFrame) -> DataFrame:
    """Count the latest job cards by company, entity and division; `depth` is the rollup level."""
    levels = ["company", "company_code", "division_code"]
    cards = validate_dimension_codes(get_latest_job_cards(staged), dimension_codes)
    bill_to_customer = blank_to_null(F.col("bill_to_customer_no"), spaces=True)
    return (
        cards.withColumnsRenamed(
            {column: DIMENSION_COLUMN_MAPPING[column] for column in CODE_COLUMNS}
        )
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("jobs"),
            F.count_if(F.col("status") == "Open").alias("open_jobs"),
            F.count_if(F.col("status") == "Completed").alias("completed_jobs"),
            F.count_distinct(bill_to_customer).alias("customers"),
        )
        .select("depth", *levels, "jobs", "open_jobs", "completed_jobs", "customers")
    )


def count_month_end_statuses(
    staged: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count jobs by month end, company and status, along with how many changed that month.

    A job's last version in each month is forward-filled until the month of its next version.
    """
    month = F.col("month")
    first = F.trunc(F.lit(first_month), "month")
    last = F.trunc(F.lit(last_month), "month")
    change_month = F.trunc(F.col("changed_at").cast("date"), "month")
    versions = parse_version_timestamps(staged, JOB_KEY).filter(change_month <= last)
    versions = versions.withColumn(
        "month", F.greatest(change_month, F.add_months(first, -1))
    )
    next_change = F.lead(month).over(
        Window.partitionBy("company", JOB_KEY).orderBy(month)
    )
    months = F.sequence(month, F.col("until"), F.expr("INTERVAL 1 MONTH"))
    return (
        get_latest_versions(versions, JOB_KEY, per=["month"])
        .withColumn("until", F.coalesce(F.add_months(next_change, -1), last))
        .withColumn("stood_in", F.explode(months))
        .filter(F.col("stood_in") >= first)
        .groupBy(
            F.last_day("stood_in").alias("month_end"),
            "company",
            blank_to_null(F.col("status"), spaces=True).alias("status"),
        )
        .agg(
            F.count("*").alias("jobs"),
            F.count_if(F.col("stood_in") == month).alias("changed_in_month"),
        )
    )


def find_billing_groups(staged: DataFrame) -> DataFrame:
    """Group customers by connected component of the bill-to/sell-to graph, with group sizes."""
    endpoints = [
        blank_to_null(F.col(name), spaces=True).alias(name) for name in CUSTOMER_COLUMNS
    ]
    members = connected_components(staged.select(*endpoints)).toDF(
        "customer_no", "group_id"
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup(members, group_sizes, ["group_id"])

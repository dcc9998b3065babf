"""General ledger accounts: dimension, change history and cross-company conflicts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsloom.finance.companies import (
    COMPANIES,
    Company,
    get_registry_entries,
    filter_sources,
    resolve_source_company,
)
from opsloom.finance.staging import (
    current_versions,
    get_latest_versions,
    split_modified_at,
    parse_version_timestamps,
    get_version_sort_columns,
)
from opsloom.functions.text import blank_to_null, fill_not_available
from opsloom.functions.times import time_bucket
from opsloom.operators.joins import left_join_skewed
from opsloom.operators.projection import project
from opsloom.operators.timeline import Timeline
from opsloom.sinks.definition import TableDefinition
from opsloom.sinks.merging import upsert_if_newer
from opsloom.sinks.table import Table

ACCOUNT_KEY = "account_no"
TRACKED_COLUMNS = ("search_name", "account_category", "account_type")


def get_current_accounts(staged: DataFrame) -> DataFrame:
    """Return each company's account versions that are latest by both change time and load time."""
    return current_versions(parse_version_timestamps(staged, ACCOUNT_KEY), ACCOUNT_KEY)


def deduplicate_by_company_priority(
    key_registry: DataFrame, companies: Sequence[Company]
) -> DataFrame:
    """Keep one registry entry per account number, preferring the earliest of `companies`."""
    rank = F.array_position(
        F.lit([company.name for company in companies]), F.col("company")
    )
    entries = filter_sources(key_registry, "account", companies).filter(
        F.col("key_no").isNotNull()
    )
    return entries.groupBy("key_no").agg(F.min_by("source", rank).alias("source"))


def union_companies(
    entries: DataFrame, staged: DataFrame, companies: Sequence[Company] = COMPANIES
) -> DataFrame:
    """Join registry entries (`key_no`, `source`) to current account versions and deduplicate.

    The first company holds the group's chart of accounts, so every entry is looked up there and
    kept if matched. Entries from other companies are also looked up in their own company and kept
    even if unmatched. Both lookups use a single join, regardless of the number of companies.
    """
    primary_company = companies[0].name
    lookup_companies = F.array_compact(
        F.array(
            F.lit(primary_company), resolve_source_company("account", companies[1:])
        )
    )
    lookups = entries.select("key_no", "source").distinct()
    lookups = lookups.select("*", F.explode(lookup_companies).alias("company"))
    current = get_current_accounts(staged).withColumnRenamed(ACCOUNT_KEY, "key_no")
    return (
        left_join_skewed(lookups, current, ["key_no", "company"])
        .filter(F.col("changed_at").isNotNull() | (F.col("company") != primary_company))
        .drop("company")
        .distinct()
    )


def account_dimension(
    key_registry: DataFrame,
    staged: DataFrame,
    companies: Sequence[Company] = COMPANIES,
    *,
    precedence: bool = False,
) -> DataFrame:
    """Return registered accounts with their current attributes, using defaults for missing values.

    With `precedence`, an account registered by several companies is kept only for the first one.
    """
    if precedence:
        entries = deduplicate_by_company_priority(key_registry, companies)
    else:
        entries = get_registry_entries(key_registry, "account")
    modified_at, utc_offset = split_modified_at(F.col("system_modified_at"))
    return project(
        union_companies(entries, staged, companies),
        gl_account_no=F.col("key_no"),
        **attributes_with_defaults(),
        last_modified_datetime=modified_at,
        last_modified_datetime_utc_offset=utc_offset,
    )


def attributes_with_defaults() -> dict[str, Column]:
    """An account's attributes, 'Not Available' if null. Only its categories may not be blank."""
    return {
        "display_name": fill_not_available(F.col("search_name")),
        "income_balance": fill_not_available(F.col("income_balance")),
        "account_category": fill_not_available(F.col("account_category"), blanks=True),
        "account_subcategory": fill_not_available(
            F.col("account_subcategory_descript"), blanks=True
        ),
        "account_type": fill_not_available(F.col("account_type")),
    }


def account_history(staged: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each account's name, category and type, by change time."""
    changed_at = F.col("changed_at")
    versions = parse_version_timestamps(staged, ACCOUNT_KEY).filter(
        changed_at.isNotNull()
    )
    latest_per_change = get_latest_versions(versions, ACCOUNT_KEY, per=["changed_at"])
    hour_bucket = time_bucket(changed_at, timedelta(hours=1))
    return (
        Timeline(["company", ACCOUNT_KEY], ["changed_at"], hour_bucket)
        .periods(latest_per_change, TRACKED_COLUMNS)
        .withColumnsRenamed({"changed_at": "valid_from", "next_at": "valid_to"})
        .select("company", ACCOUNT_KEY, "valid_from", "valid_to", *TRACKED_COLUMNS)
    )


def find_account_conflicts(staged: DataFrame) -> DataFrame:
    """Find accounts whose name or category differs across companies, ignoring case and padding."""

    def count_distinct_normalized(column: str) -> Column:
        return F.size(F.collect_set(blank_to_null(F.lower(F.trim(column))))).cast(
            "long"
        )

    # Each group has one row per company.
    return (
        get_latest_versions(parse_version_timestamps(staged, ACCOUNT_KEY), ACCOUNT_KEY)
        .groupBy(ACCOUNT_KEY)
        .agg(
            F.array_join(F.sort_array(F.collect_list("company")), ",").alias(
                "companies"
            ),
            count_distinct_normalized("search_name").alias("names"),
            count_distinct_normalized("account_category").alias("categories"),
        )
        .filter((F.col("names") > 1) | (F.col("categories") > 1))
    )


def upsert_latest_accounts(table: Table, newly_staged: DataFrame) -> DataFrame:
    """Upsert newly staged rows into a table of latest versions. The result matches a full rebuild.

    Returns the table with an `action` per row: `inserted`, `updated` or `untouched`.
    """
    keys = ["company", ACCOUNT_KEY]
    versions = parse_version_timestamps(newly_staged, ACCOUNT_KEY)
    table.create(TableDefinition(versions.schema, keys))
    before = table.read().select(*keys, F.struct("*").alias("before"))
    upsert_if_newer(
        table,
        get_latest_versions(versions, ACCOUNT_KEY),
        get_version_sort_columns(versions),
    )
    after = table.read()
    action = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") != F.struct(*after.columns), "updated")
        .otherwise("untouched")
    )
    return after.join(before, keys, "left").withColumn("action", action).drop("before")

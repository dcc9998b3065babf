"""Individual steps of the two dimension builds, each run over all staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsloom.finance import accounts, companies, job_cards, staging
from opsloom.finance.accounts import ACCOUNT_KEY
from opsloom.operators.projection import project, union_by_name
from opsloom.sources.landing import read_table, read_tables


def filter_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter all three registries to entries that belong to a company, tagged with that company."""
    entries = read_table(spark, data_dir, "key_registry")
    registries = ("account", "job", "customer")
    return union_by_name(
        *[companies.filter_sources(entries, name) for name in registries]
    )


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current account versions: the latest by both modification time and load time."""
    return accounts.get_current_accounts(
        read_table(spark, data_dir, "account_versions")
    )


def exclude_higher_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate registry entries to one per account, giving the first company priority."""
    entries = read_table(spark, data_dir, "key_registry")
    return accounts.deduplicate_by_company_priority(entries, companies.COMPANIES)


def registry_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account entries from any source that have a current version in the first company."""
    entries, staged = read_tables(spark, data_dir, "key_registry", "account_versions")
    first_company_only = companies.COMPANIES[:1]
    return accounts.union_companies(
        companies.get_registry_entries(entries, "account"), staged, first_company_only
    )


def union_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct matched account entries across all companies, before defaults are applied."""
    entries, staged = read_tables(spark, data_dir, "key_registry", "account_versions")
    return accounts.union_companies(
        companies.get_registry_entries(entries, "account"), staged
    )


def fill_not_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the dimension's attribute defaults to every staged account."""
    staged = read_table(spark, data_dir, "account_versions")
    return project(
        staged, "company", ACCOUNT_KEY, **accounts.attributes_with_defaults()
    )


def split_modified_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account version's modification time, raw and split into local time and UTC offset."""
    versions = staging.parse_version_timestamps(
        read_table(spark, data_dir, "account_versions"), ACCOUNT_KEY
    )
    local_time, offset = staging.split_modified_at(F.col("system_modified_at"))
    return project(
        versions,
        "company",
        ACCOUNT_KEY,
        "system_modified_at",
        last_modified=local_time,
        utc_offset=offset,
    )


def lookup_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the bill-to and sell-to customer numbers on the current job cards."""
    staged, entries = read_tables(spark, data_dir, "job_card_versions", "key_registry")
    return job_cards.validate_customer_numbers(
        job_cards.get_current_job_cards(staged), entries
    )


def lookup_typed_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate entity and division codes on the current job cards, after customer validation."""
    codes = read_table(spark, data_dir, "dimension_codes")
    return job_cards.validate_dimension_codes(lookup_roles(spark, data_dir), codes)


def registry_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join registered jobs to validated job cards, leaving nulls where no current card exists."""
    entries = read_table(spark, data_dir, "key_registry")
    return job_cards.join_registry_to_job_cards(
        entries, lookup_typed_dimension(spark, data_dir)
    )


def rename_and_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered jobs with the dimension's column names, before deduplication."""
    return job_cards.rename_and_tag(registry_left_join(spark, data_dir))

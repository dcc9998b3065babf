"""Finance jobs and reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsloom.finance import accounts, audits, job_cards, staging
from opsloom.finance.companies import COMPANIES, Company
from opsloom.functions.times import parse_load_time, time_literal
from opsloom.plans import CUT_OFF, FIRST_DAY, RUN_AT
from opsloom.sinks.table import Warehouse
from opsloom.sources.landing import read_table, read_tables


def account_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    companies: Sequence[Company] = COMPANIES,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Append the current ledger accounts of all companies to table `account`."""
    inputs = read_tables(spark, data_dir, "key_registry", "account_versions")
    dim_df = accounts.account_dimension(*inputs, companies)
    table = Warehouse(spark, output).table("account")
    return staging.append_dimension(
        table, dim_df, run_at, f"accounts of {list(companies)}"
    )


def account_dimension_precedence(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    ranking: Sequence[Company] = COMPANIES,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Like `account_dimension`, but keep only the top-ranked company registering each account."""
    inputs = read_tables(spark, data_dir, "key_registry", "account_versions")
    dim_df = accounts.account_dimension(*inputs, ranking, precedence=True)
    table = Warehouse(spark, output).table("account")
    return staging.append_dimension(
        table, dim_df, run_at, f"accounts by rank of {list(ranking)}"
    )


def job_card_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    companies: Sequence[Company] = COMPANIES,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Append the current job cards, with validated customers and codes, to table `job_card`."""
    inputs = read_tables(
        spark, data_dir, "key_registry", "job_card_versions", "dimension_codes"
    )
    dim_df = job_cards.build_job_card_dimension(*inputs, companies)
    table = Warehouse(spark, output).table("job_card")
    return staging.append_dimension(
        table, dim_df, run_at, f"job cards of {list(companies)}"
    )


def version_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest change and load timestamps.

    Also shows whether the dimension drops or duplicates the account.
    """
    staged = read_table(spark, data_dir, "account_versions")
    return staging.get_max_version_timestamps(
        staging.parse_version_timestamps(staged, "account_no"), "account_no"
    )


def account_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each account's validity periods to table `account_history`."""
    history = accounts.account_history(read_table(spark, data_dir, "account_versions"))
    return Warehouse(spark, output).save("account_history", history)


def account_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account numbers whose name or classification differs between companies."""
    return accounts.find_account_conflicts(
        read_table(spark, data_dir, "account_versions")
    )


def refresh_current_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Upsert the rows staged since `cut_off` into table `latest_account`.

    If the table has never been loaded, it is first initialized from rows staged before `cut_off`.
    """
    staged = read_table(spark, data_dir, "account_versions")
    table = Warehouse(spark, output).table("latest_account")
    before_cut_off = (
        parse_load_time(F.col("adf_run_time")) < time_literal(cut_off)
    ).eqNullSafe(True)
    if not table.has_data():
        accounts.upsert_latest_accounts(table, staged.filter(before_cut_off))
    return accounts.upsert_latest_accounts(
        table, staged.filter(~before_cut_off)
    ).select(
        "company",
        "account_no",
        "search_name",
        "account_category",
        *staging.VERSION_TIMESTAMP_COLUMNS,
        "action",
    )


def latest_job_card_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate job cards, keeping only the latest version of each."""
    return job_cards.get_latest_job_cards(
        read_table(spark, data_dir, "job_card_versions")
    )


def job_card_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count job cards by company, entity and division, with subtotals."""
    return job_cards.roll_up_job_cards(
        *read_tables(spark, data_dir, "job_card_versions", "dimension_codes")
    )


def job_status_month_end(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = FIRST_DAY,
    last_month: date = RUN_AT.date(),
) -> DataFrame:
    """Count jobs by status as of each month end."""
    staged = read_table(spark, data_dir, "job_card_versions")
    return job_cards.count_month_end_statuses(staged, first_month, last_month)


def customer_billing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers connected by billing relationships on job cards."""
    return job_cards.find_billing_groups(
        read_table(spark, data_dir, "job_card_versions")
    )


def job_card_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid customer and code references on job cards, with the failure reason."""
    return audits.find_invalid_references(
        *read_tables(
            spark, data_dir, "job_card_versions", "key_registry", "dimension_codes"
        )
    )


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged keys missing from the registries and registered keys that were never staged."""
    return audits.reconcile_registries(
        *read_tables(
            spark, data_dir, "key_registry", "account_versions", "job_card_versions"
        )
    )

"""Why keys are missing from the dimensions, or show as 'Not Available' in them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsloom.finance.accounts import ACCOUNT_KEY
from opsloom.finance.companies import (
    COMPANIES,
    Company,
    get_registry_entries,
    filter_sources,
    resolve_source_company,
)
from opsloom.finance.job_cards import CODE_COLUMNS, CUSTOMER_COLUMNS, JOB_KEY
from opsloom.functions.text import blank_to_null
from opsloom.operators.joins import lookup
from opsloom.operators.projection import project, union_by_name


def find_invalid_references(
    staged: DataFrame,
    key_registry: DataFrame,
    dimension_codes: DataFrame,
    companies: Sequence[Company] = COMPANIES,
) -> DataFrame:
    """Find invalid customer and dimension code references on job cards, per company and role.

    The `problem` is `wrong_list` if the value exists only for another company, source or dimension,
    and `unknown` if it is missing from the reference data.
    """
    # Each reference specifies the catalogue to search and the list that must contain the value.
    roles = [
        (column.removesuffix("_customer_no"), column, "customer", F.col("company"))
        for column in CUSTOMER_COLUMNS
    ] + [
        (name.lower(), column, "code", F.lit(name))
        for column, name in CODE_COLUMNS.items()
    ]
    reference_structs = [
        F.struct(
            F.lit(role).alias("role"),
            blank_to_null(F.col(column), spaces=True).alias("reference"),
            F.lit(catalogue).alias("catalogue"),
            required_list.alias("required_list"),
        )
        for role, column, catalogue, required_list in roles
    ]
    reference_counts = (
        staged.filter(F.col(JOB_KEY).isNotNull())
        .select("company", JOB_KEY, F.inline(F.array(*reference_structs)))
        .filter(F.col("reference").isNotNull())
        .groupBy("company", "role", "reference", "catalogue", "required_list")
        .agg(F.count_distinct(JOB_KEY).alias("jobs"))
    )
    customers = get_registry_entries(key_registry, "customer").select(
        F.lit("customer"), "key_no", resolve_source_company("customer", companies)
    )
    known_references = (
        customers.union(dimension_codes.select(F.lit("code"), "code", "dimension_code"))
        .toDF("catalogue", "reference", "list")
        .groupBy("catalogue", "reference")
        .agg(F.collect_set("list").alias("lists"))
    )
    problem = F.when(F.col("lists").isNull(), "unknown").when(
        ~F.array_contains("lists", F.col("required_list")), "wrong_list"
    )
    return (
        lookup(reference_counts, known_references, ["catalogue", "reference"])
        .select("company", "role", "reference", problem.alias("problem"), "jobs")
        .filter(F.col("problem").isNotNull())
    )


def reconcile_registries(
    key_registry: DataFrame,
    staged_accounts: DataFrame,
    staged_jobs: DataFrame,
    companies: Sequence[Company] = COMPANIES,
) -> DataFrame:
    """Find keys that exist only in staging or only in the registry, per registry and company."""
    key_dfs = []
    for registry, staged, key in (
        ("account", staged_accounts, ACCOUNT_KEY),
        ("job", staged_jobs, JOB_KEY),
    ):
        entries = filter_sources(key_registry, registry, companies)
        staged = staged.withColumns({"registry": F.lit(registry), "key_no": F.col(key)})
        key_dfs.append(
            project(entries, "registry", "company", "key_no", staged=F.lit(False))
        )
        key_dfs.append(
            project(staged, "registry", "company", "key_no", staged=F.lit(True))
        )
    only_staged = F.bool_and("staged")
    only_registered = ~F.bool_or("staged")
    problem = F.when(only_staged, "unregistered").when(only_registered, "never_staged")
    return (
        union_by_name(*key_dfs)
        .filter(F.col("key_no").isNotNull())
        .groupBy("registry", "company", "key_no")
        .agg(problem.alias("problem"), F.count("*").alias("affected_rows"))
        .filter(F.col("problem").isNotNull())
    )

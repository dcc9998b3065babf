"""Definitions of the consolidated companies and helpers for their key registry entries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Suffixes of the registry source names for a company's jobs and customers.
JOB_SOURCES = ("gl_entries", "job_card")
CUSTOMER_SOURCES = ("gl_entries", "customer", "job_card")


@dataclass(frozen=True)
class Company:
    """A company, identified by its `name` in the staging tables.

    Companies with job cards also have a registry source `prefix` and an `origin` label.
    """

    name: str
    prefix: str | None = None
    origin: str | None = None

    def sources(self, registry: str) -> list[str]:
        """Return the company's source names in the `account`, `job` or `customer` registry."""
        if registry == "account":
            return [f"{self.name}_accounts"]
        suffixes = {"job": JOB_SOURCES, "customer": CUSTOMER_SOURCES}[registry]
        return [f"{self.prefix}_{suffix}" for suffix in suffixes] if self.prefix else []


# The companies in order of precedence.
COMPANIES = (
    Company("company1", prefix="bc", origin="Company1"),
    Company("company2", prefix="Company2", origin="Company2"),
    Company("company3"),
    Company("company4"),
)


def resolve_source_company(registry: str, companies: Sequence[Company]) -> Column:
    """Map a registry entry's `source` to its company name, or null if there is no match."""
    name = F.lit(None).cast("string")
    for company in reversed(companies):
        name = F.when(
            F.col("source").isin(company.sources(registry)), company.name
        ).otherwise(name)
    return name


def get_registry_entries(key_registry: DataFrame, registry: str) -> DataFrame:
    """Return all entries in the `account`, `job` or `customer` registry."""
    return key_registry.filter(F.col("registry") == registry)


def filter_sources(
    key_registry: DataFrame, registry: str, companies: Sequence[Company] = COMPANIES
) -> DataFrame:
    """Filter a registry to the entries that belong to `companies` and add a `company` column."""
    sources = [source for company in companies for source in company.sources(registry)]
    entries = get_registry_entries(key_registry, registry).filter(
        F.col("source").isin(sources)
    )
    return entries.withColumn("company", resolve_source_company(registry, companies))

"""Read the monitoring tables and prepare them as inputs to the network functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsloom.network.inventory import get_instance_sources
from opsloom.network.report import Customer, MonitoringData
from opsloom.network.samples import classify_status
from opsloom.sinks.table import Warehouse
from opsloom.sources.landing import read_table, read_tables

CUSTOMER = Customer("Customer", "CUS999", ("Network/WAN", "Network/Stores"))
FACT_TABLE = "metric_facts"


def read_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each instance with its device and data source."""
    return get_instance_sources(
        *read_tables(spark, data_dir, "datasources", "instances")
    )


def read_samples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the sample pages and their instance sources."""
    return read_table(spark, data_dir, "sample_pages"), read_sources(spark, data_dir)


def read_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the status samples and classify each as up or down."""
    return classify_status(*read_samples(spark, data_dir))


def read_monitoring(
    spark: SparkSession, data_dir: str, facts_in: str | None = None
) -> MonitoringData:
    """Read all report inputs, including the metric fact table from warehouse `facts_in` if given."""
    devices, alerts = read_tables(spark, data_dir, "devices", "alerts")
    facts = Warehouse(spark, facts_in).table(FACT_TABLE).read() if facts_in else None
    return MonitoringData(devices, *read_samples(spark, data_dir), alerts, facts)

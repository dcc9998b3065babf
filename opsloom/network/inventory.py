"""The monitoring hierarchy: devices, data sources and data source instances."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsloom.operators.joins import lookup
from opsloom.operators.projection import project, union_by_name

# Names defined by the monitoring service: four data sources and two device properties.
HOST_STATUS = "HostStatus"
PING = "Ping"
PORTS_64_BIT = "snmp64_If-"
PORTS_32_BIT = "snmpIf-"
CUSTOMER_PROPERTY = "cmdb.customer_code"
GROUP_PROPERTY = "system.staticgroups"

# Each entry is (child table, key column, parent table).
FOREIGN_KEYS = (
    ("datasources", "device_id", "devices"),
    ("instances", "device_id", "devices"),
    ("sample_pages", "device_id", "devices"),
    ("alerts", "device_id", "devices"),
    ("instances", "datasource_id", "datasources"),
    ("sample_pages", "instance_id", "instances"),
    ("instances", "instance_id", "sample_pages"),
)


def filter_by_properties(
    devices: DataFrame, customer_code: str, groups: Sequence[str]
) -> DataFrame:
    """Return the customer's devices that belong to any of `groups`."""
    return devices.filter(
        _has_property("inherited_properties", CUSTOMER_PROPERTY, [customer_code])
        & _has_property("system_properties", GROUP_PROPERTY, groups)
    )


def devices_by_customer(devices: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return the devices in any of `groups`, one row per non-empty inherited `customer_code`."""
    codes = F.filter(
        "inherited_properties", lambda item: item["name"] == CUSTOMER_PROPERTY
    )
    return (
        devices.filter(_has_property("system_properties", GROUP_PROPERTY, groups))
        .withColumn("customer_code", F.explode(F.array_distinct(codes["value"])))
        .filter(F.col("customer_code") != "")
    )


def _has_property(properties: str, name: str, values: Sequence[str]) -> Column:
    return F.exists(
        properties, lambda item: (item["name"] == name) & item["value"].isin(*values)
    )


def get_customer_codes(devices: DataFrame) -> DataFrame:
    """Return each `device_id` with its first inherited `customer_code`, or null if it has none."""
    codes = F.filter(
        "inherited_properties", lambda item: item["name"] == CUSTOMER_PROPERTY
    )
    return project(devices, "device_id", customer_code=F.get(codes, 0)["value"])


def with_customer(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Add `customer_code` by joining on `device_id`; null for retired devices."""
    return df.join(get_customer_codes(devices), "device_id", "left")


def get_instance_sources(datasources: DataFrame, instances: DataFrame) -> DataFrame:
    """Map each `instance_id` to its `device_id` and lower-case `source_name` (null if unknown)."""
    source_names = project(
        datasources, "datasource_id", source_name=F.lower("datasource_name")
    )
    joined = instances.join(source_names, "datasource_id", "left")
    return joined.select("instance_id", "device_id", "source_name")


def is_source(*names: str) -> Column:
    """Check whether a row's data source is one of `names`, ignoring case."""
    return F.col("source_name").isin(*[name.lower() for name in names])


def resolve_instances(sources: DataFrame, *names: str) -> DataFrame:
    """Return the instances of the named data sources."""
    return sources.filter(is_source(*names))


def prefer_source(
    sources: DataFrame, preferred: str = PORTS_64_BIT, fallback: str = PORTS_32_BIT
) -> DataFrame:
    """Drop a device's `fallback` instances if it has a `preferred` one, so they are never mixed."""
    superseded = project(
        resolve_instances(sources, preferred),
        "device_id",
        source_name=F.lit(fallback.lower()),
    )
    return lookup(
        sources, superseded.distinct(), ["device_id", "source_name"], "left_anti"
    )


def select_port_instances(sources: DataFrame) -> DataFrame:
    """Select each device's 64-bit port instances, falling back to 32-bit if it has none."""
    return prefer_source(resolve_instances(sources, PORTS_64_BIT, PORTS_32_BIT))


def count_ports(devices: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each device's port data source and its counts of used and ignored ports."""
    counts = (
        resolve_instances(sources, PORTS_64_BIT, PORTS_32_BIT)
        .groupBy("device_id")
        .agg(
            F.count_if(is_source(PORTS_64_BIT)).alias("wide"),
            F.count_if(is_source(PORTS_32_BIT)).alias("narrow"),
        )
    )
    count_64_bit = F.col("wide")
    count_32_bit = F.col("narrow")
    return project(
        devices.join(counts, "device_id", "left").fillna(0, ["wide", "narrow"]),
        "device_id",
        port_source=F.when(count_64_bit > 0, PORTS_64_BIT).when(
            count_32_bit > 0, PORTS_32_BIT
        ),
        ports=F.when(count_64_bit > 0, count_64_bit).otherwise(count_32_bit),
        ignored_ports=F.when(count_64_bit > 0, count_32_bit).otherwise(0),
    )


def find_orphaned_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphaned rows per `FOREIGN_KEYS` entry and missing ID.

    Each table is scanned once, and a single aggregation counts each ID across all tables.
    """
    references = []
    for name, df in tables.items():
        columns = sorted(
            {
                column
                for child, column, parent in FOREIGN_KEYS
                if name in (child, parent)
            }
        )
        references.append(
            df.unpivot(F.lit(name).alias("table"), columns, "column", "missing_id")
        )
    counts = (
        union_by_name(*references)
        .groupBy("column", "missing_id")
        .agg(*[F.count_if(F.col("table") == name).alias(name) for name in tables])
    )
    orphan_counts = [
        F.when((F.col("column") == column) & (F.col(parent) == 0), F.col(child)).alias(
            f"{child}.{column}"
        )
        for child, column, parent in FOREIGN_KEYS
    ]
    return (
        counts.select("missing_id", *orphan_counts)
        .unpivot("missing_id", None, "link", "affected_rows")
        .filter(F.col("affected_rows") > 0)
        .select("link", "missing_id", "affected_rows")
    )

"""K-means clustering of devices into peer groups with similar link quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from opsloom.network.inventory import PING, resolve_instances
from opsloom.network.kpis import PING_MEASURES, pooled_mean
from opsloom.network.samples import (
    explode_samples,
    filter_pages_by_metrics,
    parse_metric,
)
from opsloom.operators.projection import project
from opsloom.session import stage
from opsloom.sinks.table import Warehouse


def compute_link_quality(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute `mean_latency` and `mean_loss` per device from non-negative readings.

    Devices missing either mean are dropped.
    """
    samples = explode_samples(filter_pages_by_metrics(pages, *PING_MEASURES))
    valid_values = {
        name: F.when(F.col(name) >= 0, F.col(name)) for name in PING_MEASURES
    }
    return (
        project(
            samples,
            "instance_id",
            **{name: parse_metric(name) for name in PING_MEASURES},
        )
        .groupBy("instance_id")
        .agg(
            *[
                F.sum(value).alias(f"{name}_sum")
                for name, value in valid_values.items()
            ],
            *[
                F.count(value).alias(f"{name}_count")
                for name, value in valid_values.items()
            ],
        )
        .join(resolve_instances(sources, PING), "instance_id")
        .groupBy("device_id")
        .agg(
            pooled_mean("latency").alias("mean_latency"),
            pooled_mean("packet_loss").alias("mean_loss"),
        )
        .dropna()
    )


def cluster_devices(
    quality: DataFrame, warehouse: Warehouse, k: int = 4, tolerance: float = 0.02
) -> DataFrame:
    """Assign each device a `cluster` and save the centroids to table `device_cluster_centres`.

    The features are `log1p` of mean latency and mean loss. Clusters are initialized from `k`
    latency quantile buckets and can only improve on them, which MLlib's random initialization would
    not guarantee. Each iteration is one aggregation that returns a row per cluster. The result is
    the first assignment in which at most a `tolerance` fraction of devices is closer to another
    cluster's centroid.
    """
    points = stage(
        quality.withColumns({"x": F.log1p("mean_latency"), "y": F.log1p("mean_loss")})
    )
    quantiles = points.approxQuantile("x", [i / k for i in range(1, k)], 1e-4)
    latency_bucket = sum(
        ((F.col("x") > quantile).cast("int") for quantile in quantiles), F.lit(0)
    )
    cluster = _find_nearest_centroid(
        _compute_centroids(points, latency_bucket).collect()
    )
    centroids = _compute_centroids(points, cluster).collect()
    while True:
        new_cluster = _find_nearest_centroid(centroids)
        centroids = _compute_centroids(
            points, new_cluster, F.count_if(new_cluster != cluster).alias("moved")
        ).collect()
        if sum(row.moved for row in centroids) <= tolerance * sum(
            row.devices for row in centroids
        ):
            break
        cluster = new_cluster
    warehouse.save("device_cluster_centres", _compute_centroids(points, cluster))
    return points.withColumn("cluster", cluster).drop("x", "y")


def _compute_centroids(
    points: DataFrame, cluster: Column, *extra_aggs: Column
) -> DataFrame:
    return points.groupBy(cluster.alias("cluster")).agg(
        F.avg("x").alias("log_latency"),
        F.avg("y").alias("log_loss"),
        F.count("*").alias("devices"),
        *extra_aggs,
    )


def _find_nearest_centroid(centroids: Sequence[Row]) -> Column:
    x, y = F.col("x"), F.col("y")
    candidates = [
        F.struct(
            F.hypot(x - centroid.log_latency, y - centroid.log_loss).alias("distance"),
            F.lit(centroid.cluster).alias("cluster"),
        )
        for centroid in centroids
    ]
    return F.array_min(F.array(*candidates))["cluster"] if candidates else F.lit(0)

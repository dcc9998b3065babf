"""Connected components of a graph with integer node ids, computed in few shuffles.

Edges are hash-partitioned by their larger endpoint into partitions of bounded size. Each task
contracts its edges into stars, and a join then redirects every edge to the star center of its
smaller endpoint. These are the small-star and large-star steps, with small-star applied to whole
partitions (based on Park, Myaeng and Kang, "PACC: Large Scale Connected Component Computation on
Hadoop and Spark", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsloom.llm.batches import map_batches
from opsloom.llm.corpus import materialize, materialize_and_count
from opsloom.operators.joins import lookup

EDGES_PER_PARTITION = 500_000


def find_connected_components(
    edges: DataFrame, edges_per_partition: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Label each `node` of a two-column edge list with its smallest reachable node as `component`.

    The smallest node of each component is omitted from the output. `edges_per_partition` controls
    task size and does not affect the result.
    """

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            _find_local_components(*map(np.asarray, batch.columns)) for batch in batches
        )

    def contract_partition(partition: pa.Table) -> pa.Table:
        node = partition["node"].to_numpy()
        component = partition["component"].to_numpy()
        stars = _find_local_components(node, component)
        changed = partition["moved"].to_numpy() | (
            stars[1][np.searchsorted(stars[0], node)] != component
        )
        any_changed = np.full(len(stars[0]), changed.any())
        return pa.table([*stars, any_changed], ["node", "component", "moved"])

    # Contract before shuffling so that a high-degree node keeps only one edge per batch.
    stars, num_edges = materialize_and_count(
        map_batches(edges, contract_batches, "node long, component long")
    )
    stars, num_partitions = (
        stars.withColumn("moved", F.lit(True)),
        num_edges // edges_per_partition + 1,
    )
    while True:
        partitioned = stars.withColumn(
            "part", F.pmod(F.xxhash64("node"), F.lit(num_partitions))
        ).groupBy("part")
        stars = materialize(
            partitioned.applyInArrow(
                contract_partition, "node long, component long, moved boolean"
            )
        )
        if num_partitions == 1 or stars.filter("moved").isEmpty():
            return stars.drop("moved")
        star_centers = (
            stars.groupBy("node").agg(F.min("component")).toDF("component", "centre")
        )
        stars = lookup(stars, star_centers, ["component"]).selectExpr(
            "node",
            "coalesce(centre, component) AS component",
            "centre IS NOT NULL AS moved",
        )


def _find_local_components(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Return the sorted non-root nodes and their roots (the smallest node in each component)."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parents = np.arange(len(nodes))
    while ((roots := parents[endpoints])[0] != roots[1]).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    is_non_root = parents < np.arange(len(nodes))
    return [nodes[is_non_root], nodes[parents[is_non_root]]]

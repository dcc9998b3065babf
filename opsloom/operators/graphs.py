"""Join-based graph algorithms for chains, trees and connected components of any depth.

Pointer jumping multiplies the distance covered in each iteration, so a chain of a million edges
needs ten iterations. Each iteration is staged in the shared directory, and no step materializes the
transitive closure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsloom.operators.joins import lookup
from opsloom.operators.projection import union_by_name
from opsloom.session import stage, stage_with_metrics

# One iteration of four hops shuffles no more than two iterations of two, and stages half as often.
_HOPS_PER_ITERATION = 4


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Find the `root` and `depth` of each distinct `node` by following `parent`.

    A node whose parent is null or unknown is a root. Both results are null for nodes in a cycle and
    their descendants.
    """
    edges = stage(_nullify_unknown_parents(nodes))
    unresolved = edges.filter(F.col("parent").isNotNull()).selectExpr(
        "node", "parent AS root", "1L AS depth", "false AS arrived"
    )
    resolved: list[DataFrame] = []
    while True:
        ancestors = union_by_name(unresolved, *resolved).toDF(
            "root", "next_root", "steps", "at_top"
        )
        for _ in range(_HOPS_PER_ITERATION - 1):
            unresolved = unresolved.join(ancestors, "root", "left").selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "depth + coalesce(steps, 0) AS depth",
                "coalesce(at_top, true) AS arrived",
            )
        staged, metrics = stage_with_metrics(
            unresolved, rows=F.count("*"), arrived=F.count_if("arrived")
        )
        resolved.append(staged.filter("arrived"))
        unresolved = staged.filter("NOT arrived")
        # Depths are contiguous, so if an iteration resolves no nodes, the rest all lead to cycles.
        if metrics["arrived"] in (0, metrics["rows"]):
            break
    roots = edges.filter(F.col("parent").isNull()).selectExpr(
        "node", "node AS root", "0L AS depth"
    )
    return union_by_name(roots, *resolved, unresolved.select("node")).drop("arrived")


def compute_subtree_totals(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Sum `weights` over each `node` and all its descendants in the `parent` hierarchy.

    Each node counts once, so every node in a cycle gets the total of the cycle and its descendants.
    """
    edges = stage(_nullify_unknown_parents(nodes))
    state = edges.withColumnRenamed("parent", "hop_1")
    prev_target_count = None
    while True:
        state, metrics = stage_with_metrics(
            _propagate_totals(state, weights), targets=F.count_if("is_target")
        )
        # The set of pointer targets shrinks with every iteration until only cycles remain.
        if metrics["targets"] in (0, prev_target_count):
            break
        prev_target_count = metrics["targets"]
    acyclic_totals = state.filter("NOT is_target").select("node", *weights)
    if not metrics["targets"]:
        return acyclic_totals
    cycle_edges = edges.join(state.filter("is_target"), "node", "left_semi").select(
        "node", "parent"
    )
    cycles = connected_components(cycle_edges)
    cycle_totals = (
        edges.join(state.select("node", "hop_1"), "node")
        .transform(
            lookup, cycles.withColumnRenamed("node", "hop_1"), ["hop_1"], "inner"
        )
        .groupBy("component")
        .agg(*[F.sum(name).alias(name) for name in weights])
    )
    return acyclic_totals.unionByName(
        lookup(cycles, cycle_totals, ["component"]).drop("component")
    )


def _propagate_totals(state: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Add each node's partial totals to the ancestors it skips, and point it at the last hop."""
    path_nodes = F.array(
        "node", *[f"hop_{hop}" for hop in range(1, _HOPS_PER_ITERATION + 1)]
    )
    hop = F.col("hop")
    return (
        _with_hops(state)
        .select(
            F.posexplode(path_nodes).alias("hop", "node"),
            f"hop_{_HOPS_PER_ITERATION}",
            *weights,
        )
        .filter(F.col("node").isNotNull())
        .groupBy("node")
        .agg(
            F.first(
                F.when(hop == 0, F.col(f"hop_{_HOPS_PER_ITERATION}")), ignorenulls=True
            ).alias("hop_1"),
            F.bool_or(hop == _HOPS_PER_ITERATION).alias("is_target"),
            *[
                F.try_sum(F.when(hop < _HOPS_PER_ITERATION, F.col(name))).alias(name)
                for name in weights
            ],
        )
    )


def follow_chains(links: DataFrame, starts: DataFrame) -> DataFrame:
    """Return each `node` reachable from `starts`, with its 0-based position as `place`.

    Traversal follows (`node`, `successor`) links and stops at a null successor or a visited node.
    """
    pointers = links.selectExpr("node", "successor AS hop_1")
    visited = starts.selectExpr("node", "0L AS place")
    stride = 1
    while True:
        hops = stage(_with_hops(pointers.filter(F.col("hop_1").isNotNull())))
        path_nodes = F.array(
            "node", *[f"hop_{hop}" for hop in range(1, _HOPS_PER_ITERATION)]
        )
        visited, metrics = stage_with_metrics(
            visited.join(hops, "node", "left")
            .select("place", F.posexplode(path_nodes).alias("hop", "node"))
            .filter(F.col("node").isNotNull())
            .groupBy("node")
            .agg(
                F.min(F.col("place") + F.col("hop").cast("long") * stride).alias(
                    "place"
                )
            ),
            place=F.max("place"),
        )
        stride *= _HOPS_PER_ITERATION
        # All positions below the new stride are covered. If the last is empty, every chain ended.
        if metrics["place"] != stride - 1:
            return visited
        pointers = hops.selectExpr("node", f"hop_{_HOPS_PER_ITERATION} AS hop_1")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of two-column, undirected `edges` with its `component`'s minimum node.

    An edge with one null endpoint only adds the other as a node. The algorithm alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014).
    """
    endpoints = edges.columns
    canonical_edges = stage(
        edges.select(
            F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
        ).distinct()
    )
    links = canonical_edges.filter("high <> low")
    changed = True
    while changed:
        links, metrics = stage_with_metrics(
            _contract_edges(links), moved=F.count_if("moved")
        )
        links = links.drop("moved")
        changed = metrics["moved"]
    nodes = canonical_edges.select(
        F.explode(F.array_compact(F.array("high", "low"))).alias("node")
    )
    return (
        nodes.selectExpr("node", "node AS component")
        .unionByName(links.selectExpr("high AS node", "low AS component"))
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step, flagging changed edges as `moved`."""

    def get_min_neighbour(df: DataFrame) -> DataFrame:
        return df.groupBy("high").agg(F.min("low").alias("least"))

    large_star = lookup(
        edges, get_min_neighbour(edges).withColumnRenamed("high", "low"), ["low"]
    ).selectExpr("high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved")
    small_star = lookup(large_star, get_min_neighbour(large_star), ["high"]).selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low <> least AS moved",
    )
    return small_star.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def _nullify_unknown_parents(nodes: DataFrame) -> DataFrame:
    known = nodes.selectExpr("node AS parent", "node AS _known")
    return (
        lookup(nodes, known, ["parent"])
        .drop("parent")
        .withColumnRenamed("_known", "parent")
    )


def _with_hops(pointers: DataFrame) -> DataFrame:
    """Extend (`node`, `hop_1`) with a column per further hop, null past the end of the chain."""
    hops = pointers
    for hop in range(1, _HOPS_PER_ITERATION):
        next_hop = pointers.selectExpr(f"node AS hop_{hop}", f"hop_1 AS hop_{hop + 1}")
        hops = hops.join(
            next_hop.filter(F.col(f"hop_{hop + 1}").isNotNull()), f"hop_{hop}", "left"
        )
    return hops

"""Test pointer-jumping graph operators against sequential traversal."""

from __future__ import annotations

import random
from collections import Counter

from opsloom.operators import graphs
from tests.support import create_df, collect_sorted_rows


def generate_parents() -> dict[int, int | None]:
    """Build a shuffled parent map: a long chain, a star, cycles with tails, orphans and random trees."""
    rng = random.Random(1)
    parents = {0: None} | {node: node - 1 for node in range(1, 70)}
    parents |= {node: 30 for node in range(70, 150)}
    parents |= {150: 150, 151: 152, 152: 151, 153: 171} | {
        n: n - 1 for n in range(154, 200)
    }
    parents |= {
        node: rng.choice([None, 999, rng.randrange(300)]) for node in range(200, 300)
    }
    shuffled_ids = dict(zip(parents, rng.sample(list(parents), len(parents))))
    return {
        shuffled_ids[node]: shuffled_ids.get(parent, parent)
        for node, parent in parents.items()
    }


PARENTS = generate_parents()


def walk(node: int) -> list[int]:
    path = []
    while node in PARENTS and node not in path:
        path.append(node)
        node = PARENTS[node]
    return path


def test_resolves_root_unless_path_enters_cycle(spark):
    expected = []
    for path in map(walk, sorted(PARENTS)):
        has_cycle = PARENTS[path[-1]] in path
        expected.append(
            (path[0], None, None) if has_cycle else (path[0], path[-1], len(path) - 1)
        )
    resolved_df = graphs.resolve_roots(
        create_df(spark, "node int, parent int", PARENTS.items())
    )
    assert collect_sorted_rows(resolved_df) == expected


def test_subtree_totals_count_each_node_once_even_in_cycles(spark):
    expected = Counter()
    for node in PARENTS:
        expected.update(dict.fromkeys(walk(node), node + 1))
    nodes = [(node, parent, node + 1) for node, parent in PARENTS.items()]
    totals_df = graphs.compute_subtree_totals(
        create_df(spark, "node int, parent int, w long", nodes), ["w"]
    )
    assert collect_sorted_rows(totals_df) == sorted(expected.items())


def test_follow_chains_stops_at_end_or_first_revisited_node(spark):
    links = [(n, n + 1) for n in range(40)] + [
        (40, None),
        (50, 51),
        (51, 52),
        (52, 51),
        (60, 2),
    ]
    starts_df = create_df(spark, "node int", [(0,), (50,)])
    visited_df = graphs.follow_chains(
        create_df(spark, "node int, successor int", links), starts_df
    )
    assert collect_sorted_rows(visited_df) == [(n, n) for n in range(41)] + [
        (50, 0),
        (51, 1),
        (52, 2),
    ]


def test_connected_components_use_minimum_node_id_as_label(spark):
    edges = [*PARENTS.items(), (None, None), (None, 500), *list(PARENTS.items())[:20]]
    groups = {node: {node} for edge in edges for node in edge if node is not None}
    for src, dst in edges:
        if None not in (src, dst):
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    components_df = graphs.connected_components(create_df(spark, "a int, b int", edges))
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(group)) for node, group in groups.items()
    )

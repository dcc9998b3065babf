from __future__ import annotations

import math
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from opsloom.llm import queries, top_k
from opsloom.llm.top_k import find_top_k_inner_products
from tests.llm.corpora import assert_rows_equal, collect_tuples
from tests.support import assert_same_rows, create_df


def brute_force_top_k(
    query_rows: list[tuple], items: list[tuple], k: int
) -> list[tuple]:
    matches = []
    for query_id, query in query_rows:
        scores = [
            (-sum(map(mul, query, item)), vec_id)
            for vec_id, item in items
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        matches += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return matches


@pytest.mark.parametrize("table", ["sample", "few", "empty"])
def test_top_k_query_matches_brute_force(spark, sample_tables, tmp_path, table):
    sample = pq.read_table(
        f"{sample_tables}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    valid_rows = [
        (1000, []),
        (-50, [0.5, -0.25]),
        (1001, [0.5, -0.25]),
        (1001, [0.5, -0.25]),
    ]
    valid_rows += (
        [tuple(row.values()) for row in sample.to_pylist()] if table == "sample" else []
    )
    invalid_rows = [
        (1050, None),
        (1100, [1, None]),
        (1150, [math.nan]),
        (7, [math.inf]),
        (None, [9]),
    ]
    rows = [
        dict(zip(sample.column_names, row))
        for row in valid_rows + invalid_rows
        if table != "empty"
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, sample.schema), tmp_path / "embeddings.parquet"
    )
    items = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in valid_rows
        if rows
    ]
    expected = brute_force_top_k(
        [item for item in items if item[0] % 50 == 0], items, 5
    )
    assert_rows_equal(queries.best_matches(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("number", ["long", "double"])
def test_tiled_search_is_exact_with_ties_and_varying_norms(spark, number):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-2, 3, (1500, 6)) * rng.integers(0, 5, (1500, 1))
    vectors[::3] = vectors[1]
    items = list(enumerate(vectors.astype(int if number == "long" else float).tolist()))
    query_rows = items[::37]
    schema = f"vec_id long, vector array<{number}>"
    input_dfs = create_df(spark, schema, query_rows), create_df(spark, schema, items)
    result_df = find_top_k_inner_products(
        *input_dfs, 7, block_items=400, block_queries=16, leading_energy=0.5
    )
    assert_same_rows(collect_tuples(result_df), brute_force_top_k(query_rows, items, 7))


def test_empty_queries_or_items_return_no_rows(spark):
    vectors_df = create_df(
        spark, "vec_id long, vector array<long>", [(n, [n, 1]) for n in range(5)]
    )
    for input_dfs in (
        (vectors_df, vectors_df.filter("vec_id < 0")),
        (vectors_df.filter("vec_id < 0"), vectors_df),
    ):
        assert_rows_equal(find_top_k_inner_products(*input_dfs, 2, block_items=2), [])


def test_large_scores_are_exact_and_clamped_to_long_range(spark):
    items = [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**40, 0]), (4, [-(2**40), 0])]
    vectors_df = create_df(spark, "vec_id long, vector array<long>", items)
    expected = [(3, 2**63 - 1), (2, 2**62 + 2), (4, 1 - 2**63)]
    assert_rows_equal(
        find_top_k_inner_products(vectors_df.filter("vec_id = 1"), vectors_df, 5),
        expected,
        "vec_id",
        "score",
    )


def test_bounds_prune_most_exact_inner_products(monkeypatch):
    rng = np.random.default_rng(3)
    original_products = top_k._products
    product_counts = []
    vectors = rng.normal(size=(8000, 32)) * 0.8 ** np.arange(32)
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    ids = np.arange(len(vectors))
    norms = np.linalg.norm(vectors, axis=1)
    columns = {
        "vector": list(vectors),
        "length": norms,
        "floor": np.full(len(ids), -np.inf),
    }
    table = pa.table(columns | dict.fromkeys(("vec_id", "place", "query"), ids))

    def spy_on_products(query_vectors, query_indices, item_vectors, item_indices):
        product_counts.append(len(query_indices))
        return original_products(
            query_vectors, query_indices, item_vectors, item_indices
        )

    monkeypatch.setattr(top_k, "_products", spy_on_products)
    assert (
        len(top_k._TopKSearch(np.eye(32)[:, :8], 5, True).best(table[::80], table))
        == 500
    )
    assert sum(product_counts) < 0.05 * 100 * len(vectors)

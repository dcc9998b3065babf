from __future__ import annotations

import random

import pytest

from opsloom.llm import queries
from opsloom.llm.components import find_connected_components
from opsloom.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    create_docs_df,
    apply_random_edits,
    generate_text,
    read_docs,
    collect_tuples,
)
from tests.support import create_df

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def test_near_duplicates_query_matches_brute_force(spark, corpus):
    expected = brute_force.find_near_duplicates(read_docs(corpus))
    assert_rows_equal(queries.near_duplicates(spark, corpus), expected)


def test_dense_clusters_near_threshold_match_brute_force(spark):
    rng = random.Random(1)
    base_text = generate_text("base", 120)
    variants = [apply_random_edits(base_text, n, 3) for n in range(40)]
    texts = variants + [
        apply_random_edits(rng.choice(variants), -n, rng.randint(1, 4))
        for n in range(200)
    ]
    chain_words = generate_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 320, 10)]
    texts += [
        f"{generate_text('quote', 60)} {generate_text(n, 40)}" for n in range(100)
    ]
    docs = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = list(brute_force.find_near_duplicates(docs))
    assert 110 < sum(is_kept for *_, is_kept in expected) < 300
    grouped_df = group_near_duplicates(create_docs_df(spark, docs), block_shingles=4000)
    assert_rows_equal(grouped_df, expected, *RESULT_COLUMNS)


def test_deduplication_keeps_one_row_per_group_with_inclusive_threshold(spark):
    docs = [(1, "a b c d e f g h")] * 2 + [(2, "A b c d e f g"), (3, "a b c d e f")]
    docs += [(4, None), (5, " "), (6, "É"), (7, "é")]
    deduplicated = collect_tuples(drop_near_duplicates(create_docs_df(spark, docs)))
    assert sorted(deduplicated) == [docs[0], *docs[3:]]


def test_pairs_at_threshold_share_an_lsh_key():
    config = MinHashConfig()
    assert config.miss_probability < 1e-5
    for seed in range(300):
        words = generate_text(seed, 84).split()
        left_keys, right_keys = (
            config.sketch(" ".join(doc_words).encode())[2]
            for doc_words in (words, words[:64])
        )
        assert (left_keys == right_keys).reshape(2, -1).any(axis=1).all()


@pytest.mark.parametrize("part_links", [100, 10_000])
def test_finds_chain_and_star_components_regardless_of_partitioning(spark, part_links):
    rng = random.Random(4)
    nodes = rng.sample(range(10**6), 900)
    chain, star = nodes[:500], nodes[500:]
    edges = [
        *zip(chain, chain[1:]),
        *[(max(star), node) for node in star],
        (-1, -1),
    ] * 2
    components_df = find_connected_components(
        create_df(spark, "one long, other long", edges).repartition(9), part_links
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in sorted(component)[1:]
    ]
    assert_rows_equal(components_df, expected)

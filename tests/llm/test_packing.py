from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from pyspark.sql import functions as F

from opsloom.llm import queries
from opsloom.llm.packing import (
    SEQUENCE_COSTS,
    pack_best_fit,
    pack_sequences,
    plan_sequences,
)
from opsloom.llm.tokenizing import BYTE_VOCABULARY, token_ids, resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import create_docs_df, read_docs, collect_tuples
from tests.support import create_df


def assert_valid_packing(plan: list[tuple], doc_lengths: list[tuple]) -> None:
    """Assert that all tokens are packed once, without overlap, in minimally sized sequences."""
    remaining_tokens = Counter()
    sequences = defaultdict(list)
    for doc_id, length in doc_lengths:
        remaining_tokens[doc_id] += length
    for doc_id, start, size, sequence_id, offset, capacity in plan:
        assert start % max(SEQUENCE_COSTS) == 0
        remaining_tokens[doc_id] -= size
        sequences[sequence_id].append((offset, size, capacity))
    assert not any(remaining_tokens.values())
    for chunks in sequences.values():
        offsets, sizes, capacities = zip(*sorted(chunks))
        assert offsets == tuple(accumulate(sizes[:-1], initial=0))
        assert set(capacities) == {
            min(size for size in SEQUENCE_COSTS if size >= sum(sizes))
        }


def test_best_fit_uses_tightest_bin_opens_cheapest_size_and_shrinks_bins():
    bins, offsets, capacities = pack_best_fit([12, 7, 6, 4, 3, 2], {4: 5, 8: 8, 16: 20})
    assert bins.tolist() == [0, 1, 2, 0, 3, 2]
    assert offsets.tolist() == [0, 0, 0, 12, 0, 6]
    assert capacities.tolist() == [16, 8, 8, 16, 4, 8]


def test_packing_plan_covers_all_corpus_tokens(spark, corpus):
    token_rows = brute_force.compute_stored_tokens(
        read_docs(corpus), resolve_tokenizer_path(BYTE_VOCABULARY)
    )
    assert_valid_packing(
        collect_tuples(queries.packing_plan(spark, corpus)),
        [row[:2] for row in token_rows],
    )


def test_sharded_packing_stays_efficient_with_many_duplicate_rows(spark):
    sizes = np.random.default_rng(1).lognormal(6, 1.2, 8000).astype(int) + 1
    doc_lengths = [*enumerate(sizes.tolist()), *[(None, 300)] * 4000]
    docs_df = create_df(spark, "doc_id long, n long", doc_lengths)
    plan = collect_tuples(plan_sequences(docs_df, F.col("n"), shard_pieces=1000))
    assert_valid_packing(plan, doc_lengths)
    capacities = {row[3]: row[5] for row in plan}
    assert sum(length for _, length in doc_lengths) > 0.99 * sum(capacities.values())


def test_documents_without_tokens_are_listed_with_null_sequence(spark):
    docs_df = create_df(spark, "doc_id long, n long", [(1, None), (2, 0), (3, -4)])
    plan = collect_tuples(plan_sequences(docs_df, F.col("n")))
    assert sorted(plan) == [(doc_id, 0, 0, None, None, None) for doc_id in (1, 2, 3)]


def test_packed_sequences_contain_token_ids_and_padding(spark):
    vocabulary = resolve_tokenizer_path(BYTE_VOCABULARY)
    texts = ["a b c d e f", "g", None, "h i j"]
    long_ids, short_ids, _, medium_ids = brute_force.encode_with_reference_tokenizer(
        vocabulary, texts
    )
    docs_df = create_docs_df(spark, enumerate(texts))
    packed_df = pack_sequences(docs_df, token_ids(vocabulary), {3: 4, 4: 5}, pad_id=-1)
    assert sorted(collect_tuples(packed_df)) == [
        (0, 4, long_ids[:4], [0], [0]),
        (1, 4, medium_ids + short_ids, [3, 1], [0, 3]),
        (2, 3, [*long_ids[4:], -1], [0], [0]),
    ]

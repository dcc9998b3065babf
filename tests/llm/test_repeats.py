from __future__ import annotations

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from opsloom.llm import queries
from opsloom.llm.hashing import word_hashes
from opsloom.llm.repeats import WindowConfig, find_repeated_spans
from opsloom.llm.suffix_array import longest_previous_factors, remove_repeated_bytes
from opsloom.llm.suffix_tree import (
    find_internal_nodes_at_depth,
    remove_repeated_passages,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    create_docs_df,
    generate_text,
    read_docs,
    collect_tuples,
)


def make_overlapping_repeat_docs(separator: str) -> list[tuple[int, str]]:
    """Generate documents over a three-symbol alphabet with many short, overlapping repeats."""
    rng = random.Random(3)
    sizes = {doc_id: rng.randrange(120) for doc_id in rng.sample(range(-50, 500), 150)}
    return [
        (doc_id, separator.join(rng.choices("ab\0", [5, 5, 1], k=size)))
        for doc_id, size in sizes.items()
    ]


@given(st.text("ab", min_size=1, max_size=40), st.integers(1, 4))
def test_longest_previous_factors_match_brute_force(text, min_length):
    def common_prefix_length(left, right):
        return len(commonprefix([text[left:], text[right:]]))

    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [0, *map(common_prefix_length, suffix_array, suffix_array[1:])]
    match_lengths = [
        max(
            (common_prefix_length(start, previous) for previous in range(start)),
            default=0,
        )
        for start in suffix_array
    ]
    actual = longest_previous_factors(np.array(suffix_array), np.array(lcp), min_length)
    assert actual.tolist() == [
        length * (length >= min_length) for length in match_lengths
    ]


@given(st.lists(st.integers(0, 2), min_size=4, max_size=50))
def test_internal_nodes_group_suffixes_with_equal_windows(words):
    windows = brute_force.sliding_windows(tuple(words), 4)
    starts = np.arange(len(windows))
    leaves, is_first = find_internal_nodes_at_depth(
        np.array(words), starts, starts == 0, 4
    )
    nodes = {
        frozenset(node.tolist())
        for node in np.split(leaves, np.flatnonzero(is_first))[1:]
    }
    window_groups = {
        frozenset(start for start in starts if windows[start] == window)
        for window in windows
    }
    assert nodes == {group for group in window_groups if len(group) > 1}


def test_repeated_bytes_query_matches_brute_force(spark, corpus):
    expected = brute_force.find_repeated_bytes(read_docs(corpus))
    assert_rows_equal(queries.repeated_bytes(spark, corpus), expected)


def test_repeated_passages_query_matches_brute_force(spark, corpus):
    expected = brute_force.find_repeated_passages(read_docs(corpus))
    assert_rows_equal(queries.repeated_passages(spark, corpus), expected)


@pytest.mark.parametrize(
    ("keep_first", "group_runs"), [(True, 4096), (True, 8), (False, 8)]
)
def test_removes_short_byte_repeats_regardless_of_group_size(
    spark, keep_first, group_runs
):
    docs = make_overlapping_repeat_docs("")
    deduplicated_df = remove_repeated_bytes(
        create_docs_df(spark, docs),
        min_bytes=13,
        keep_first=keep_first,
        group_runs=group_runs,
    )
    expected = [
        (row[0], *row[3:])
        for row in brute_force.find_repeated_bytes(docs, 13, keep_first)
    ]
    assert_rows_equal(
        deduplicated_df.select("doc_id", F.size("removed"), F.sha2("kept_bytes", 256)),
        expected,
    )


@pytest.mark.parametrize("group_runs", [4096, 8])
def test_removes_short_repeated_passages_regardless_of_group_size(spark, group_runs):
    docs = make_overlapping_repeat_docs(" ")
    deduplicated_df = remove_repeated_passages(
        create_docs_df(spark, docs), min_words=12, group_runs=group_runs
    )
    expected = [
        (row[0], row[3]) for row in brute_force.find_repeated_passages(docs, 12)
    ]
    assert_rows_equal(
        deduplicated_df.select("doc_id", F.sha2(F.rtrim("kept_text"), 256)), expected
    )


def test_passage_shared_by_all_documents_does_not_cause_skew(spark):
    def check_group_size(group):
        assert np.unique(group.core, return_counts=True)[1].max() <= 50
        return np.zeros(len(group.run), bool)

    docs = [
        (
            n,
            f"{generate_text(n, 30)} {generate_text('all', 60)} {generate_text(-n, 30)}",
        )
        for n in range(1, 300)
    ]
    window_config = WindowConfig.of(word_hashes, np.uint64, 50)
    spans_df = find_repeated_spans(
        create_docs_df(spark, docs), window_config, check_group_size, F.lit(True), 50
    )
    assert spans_df.count() == len(docs)


def test_passage_removal_preserves_remaining_whitespace(spark):
    docs = [(1, "a b c"), (2, "x\ty\na  b\nc z\n"), (3, None)]
    deduplicated_df = remove_repeated_passages(create_docs_df(spark, docs), min_words=3)
    assert sorted(
        collect_tuples(deduplicated_df, "doc_id", "kept_text", "removed")
    ) == [
        (1, "a b c", []),
        (2, "x\ty\nz\n", [{"start": 2, "end": 5}]),
        (3, None, []),
    ]


def test_very_long_texts_are_scanned_without_truncation(spark):
    body = generate_text("body", 100_000)
    docs = [(1, body), (2, f"#{body}"), (3, "abcde" * 120_000)]
    deduplicated_df = remove_repeated_bytes(create_docs_df(spark, docs))
    assert_rows_equal(
        deduplicated_df,
        [(1, body.encode()), (2, b"#"), (3, b"abcde")],
        "doc_id",
        "kept_bytes",
    )

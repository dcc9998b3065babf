"""Cross-document passage deduplication using a prefix-partitioned, word-level suffix tree.

The full tree is never built. It is partitioned into subtrees by variable-length prefixes, each
extended until its subtree fits in one task (based on Mansour et al., "ERA: Efficient Serial and
Parallel Suffix Tree Construction for Very Long Strings", 2011; see `repeats`). Each internal node
at a depth of one window length is a repeat, and overlapping repeats merge into a maximal passage.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsloom.llm.batches import changes, apply_scalar_udf
from opsloom.llm.corpus import join_on_document_key, text_bytes
from opsloom.llm.hashing import word_hashes
from opsloom.llm.repeats import (
    RUNS_PER_GROUP,
    SPANS_TYPE,
    RunGroup,
    WindowConfig,
    merge_spans,
    find_repeated_spans,
    remove_spans,
)


def remove_repeated_passages(
    docs: DataFrame, *, min_words: int = 50, group_runs: int = RUNS_PER_GROUP
) -> DataFrame:
    """Remove repeated passages, adding `n_words`, `removed` (maximal word spans) and `kept_text`.

    A word and its trailing whitespace are removed if it is among `min_words` consecutive words that
    also occur in a document with a smaller `doc_id`. Passages are evaluated against the original
    input, and words are compared by 64-bit fingerprint without normalisation.

    Texts with nothing to remove, including nulls, are returned unchanged. Rows with the same id or
    a null id are never deduplicated against each other. `group_runs` controls the subtree size per
    task and does not affect the result.
    """
    window_config = WindowConfig.of(word_hashes, np.uint64, min_words)
    is_duplicate = F.col("_id") > F.col("first._id")
    docs_with_spans = join_on_document_key(
        docs,
        find_repeated_spans(
            docs, window_config, _flag_repeated_suffixes, is_duplicate, group_runs
        ),
    )
    result_type = f"n_words long, removed {SPANS_TYPE}, kept binary"
    deduped = apply_scalar_udf(_cut, result_type, text_bytes(), F.col("removed"))
    kept_text = F.coalesce(deduped["kept"].cast("string"), "text")
    return docs_with_spans.withColumns(
        {
            "n_words": deduped["n_words"],
            "removed": deduped["removed"],
            "kept_text": kept_text,
        }
    )


def find_internal_nodes_at_depth(
    words: np.ndarray, starts: np.ndarray, is_first: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build subtrees top-down, one word per level, and return their internal nodes at `depth`.

    `starts` holds suffix offsets grouped by subtree, and `is_first` marks the start of each group.
    The result has the same layout: suffix indices grouped by node, and a mask of group starts.
    """
    leaves = np.arange(len(starts))
    leaves, is_first = _drop_singleton_leaves(leaves, is_first)
    for level in range(depth):
        level_words = words[starts[leaves] + level]
        is_branch = changes(level_words) & ~is_first
        if is_branch.any():
            node_ids = np.cumsum(is_first)
            branch_indices = np.flatnonzero(
                np.isin(node_ids, node_ids[is_branch], kind="table")
            )
            child_order = branch_indices[
                np.lexsort((level_words[branch_indices], node_ids[branch_indices]))
            ]
            leaves[branch_indices], level_words[branch_indices] = (
                leaves[child_order],
                level_words[child_order],
            )
            leaves, is_first = _drop_singleton_leaves(
                leaves, is_first | changes(level_words)
            )
    return leaves, is_first


def _drop_singleton_leaves(
    leaves: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, ...]:
    has_sibling = ~(is_first & np.roll(is_first, -1))
    return leaves[has_sibling], is_first[has_sibling]


def _flag_repeated_suffixes(group: RunGroup) -> np.ndarray:
    """Flag suffixes that share a node at window depth with a suffix from a smaller document id."""
    core = group.core[group.run]
    distance = group.lead[group.run] - group.place
    subtree_order = np.lexsort((distance, core))
    is_first = changes(core[subtree_order]) | changes(distance[subtree_order])
    starts = (group.offsets[group.run] + group.place)[subtree_order]
    leaves, is_first = find_internal_nodes_at_depth(
        group.symbols, starts, is_first, group.length
    )

    suffixes = subtree_order[leaves]
    doc_ids = group.first_id[group.run[suffixes]]
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_first))
    is_repeated = np.zeros(len(group.run), bool)
    is_repeated[suffixes] = doc_ids > min_doc_ids[np.cumsum(is_first) - 1]
    return is_repeated


def _cut(text: bytes, spans: list[dict] | None) -> tuple[int, list, bytes | None]:
    """Return the word count, removed spans and remaining text (None if nothing was removed)."""
    removed_spans = merge_spans(spans)
    if not removed_spans:
        return len(text.split()), removed_spans, None
    word_offsets = [*(word.start() for word in re.finditer(rb"\S+", text)), len(text)]
    kept_bytes = remove_spans(
        text, [(word_offsets[start], word_offsets[end]) for start, end in removed_spans]
    )
    return len(word_offsets) - 1, removed_spans, kept_bytes

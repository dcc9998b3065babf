"""Byte-level substring deduplication using suffix arrays and longest previous factors (LPF).

A suffix's longest earlier match is with one of two candidates: its nearest predecessor or successor
in suffix order that starts at a smaller position (Crochemore and Ilie, "Computing Longest Previous
Factor in Linear Time and Applications", 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsloom.llm.batches import changes, apply_scalar_udf
from opsloom.llm.corpus import KEY, join_on_document_key, text_bytes
from opsloom.llm.repeats import (
    RUNS_PER_GROUP,
    SPANS_TYPE,
    RunGroup,
    WindowConfig,
    merge_spans,
    find_repeated_spans,
    remove_spans,
)


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    min_bytes: int = 200,
    keep_first: bool = True,
    group_runs: int = RUNS_PER_GROUP,
) -> DataFrame:
    """Remove repeated substrings, adding `removed` (maximal byte spans) and `kept_bytes` columns.

    A byte is removed if it is part of a substring of length `min_bytes` that also occurs earlier,
    either at a smaller `doc_id` or in the same text. If `keep_first` is false, any other occurrence
    counts. Matches may overlap, never cross documents, and are evaluated against the original
    input. Removing a span may split a multibyte character.

    Null and short texts are unaffected. Different texts with the same id are ordered by hash. Rows
    with the same id and text all count as the first occurrence, but are duplicates of each other if
    `keep_first` is false. `group_runs` controls suffix array size and does not affect the result.
    """
    window_config = WindowConfig.of(
        partial(np.frombuffer, dtype=np.uint8), np.uint8, min_bytes
    )
    is_duplicate = (
        F.struct(*KEY, "start") != F.col("first") if keep_first else F.col("total") > 1
    )
    flag_repeats = partial(_flag_repeated_suffixes, keep_first=keep_first)
    docs_with_spans = join_on_document_key(
        docs,
        find_repeated_spans(
            docs, window_config, flag_repeats, is_duplicate, group_runs
        ),
    )
    deduped = apply_scalar_udf(
        _cut, f"removed {SPANS_TYPE}, kept binary", text_bytes(), F.col("removed")
    )
    return docs_with_spans.withColumns(
        {"removed": deduped["removed"], "kept_bytes": deduped["kept"]}
    )


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest match at a smaller position, in suffix order.

    Matches shorter than `min_length` are reported as 0. `lcp` holds the length of each suffix's
    longest common prefix (LCP) with its predecessor, and starts with 0.
    """
    left_matches = _match_with_previous_smaller(positions, lcp, min_length)
    right_matches = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), min_length
    )
    return np.maximum(left_matches, right_matches[::-1])


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with its previous smaller position by vectorised pointer jumping."""
    nearest = np.arange(-1, len(positions) - 1)
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[nearest[active]] > positions[active]]):
        skipped = nearest[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        nearest[active] = nearest[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)


def _flag_repeated_suffixes(group: RunGroup, keep_first: bool) -> np.ndarray:
    suffixes, lcp = map(np.concatenate, zip(*_build_suffix_arrays(group)))
    # Suffixes in the same array are equidistant from their cores, so order them by core position.
    position_order = np.lexsort(
        (group.first_start + group.lead, group.first_digest, group.first_id)
    )
    positions = np.argsort(position_order)[group.run[suffixes]]
    lpf = longest_previous_factors(positions, lcp, group.length)
    if not keep_first:
        lpf = np.maximum(lpf, longest_previous_factors(-positions, lcp, group.length))
    is_repeated = np.zeros(len(suffixes), bool)
    is_repeated[suffixes] = lpf > 0
    return is_repeated


def _build_suffix_arrays(group: RunGroup) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a suffix array and its LCP array for each distance from the core.

    Only suffixes that start at a core need a comparison sort. The rest are ordered by induced
    sorting, stepping back one byte at a time. LCP values are capped at the window length.
    """
    max_lead = int(group.lead.max())
    columns = np.arange(max_lead + group.length)
    start_columns = (max_lead - group.lead)[:, None]
    mask = (columns >= start_columns) & (
        columns < start_columns + np.diff(group.offsets)[:, None]
    )
    aligned = np.zeros(mask.shape, np.uint8)
    aligned[mask] = group.symbols

    core_suffixes = np.ascontiguousarray(aligned[:, max_lead:])
    order = np.argsort(core_suffixes.view(f"S{group.length}").ravel(), kind="stable")
    mismatches = core_suffixes[order[1:]] != core_suffixes[order[:-1]]
    lcp = np.zeros(len(order), np.int32)
    lcp[1:] = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), group.length)
    for distance in range(max_lead + 1):
        if distance:
            first_bytes = aligned[order, max_lead - distance]
            permutation = np.argsort(first_bytes, kind="stable")
            order = order[permutation]
            lcp = np.minimum(_compute_subset_lcp(lcp, permutation) + 1, group.length)
            lcp[changes(first_bytes[permutation])] = 0
        offset_in_run = group.lead[order] - distance
        valid_ranks = np.flatnonzero(
            (offset_in_run >= 0) & (offset_in_run < group.suffix_counts[order])
        )
        yield group.suffix_offsets[order[valid_ranks]] + offset_in_run[
            valid_ranks
        ], _compute_subset_lcp(lcp, valid_ranks)


def _compute_subset_lcp(lcp: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the LCP of each entry in `ranks` with the previous one; valid where ranks increase."""
    subset_lcp = np.zeros(len(ranks), lcp.dtype)
    subset_lcp[1:] = np.minimum.reduceat(np.concatenate([lcp[1:], lcp[:1]]), ranks)[:-1]
    return subset_lcp


def _cut(text: bytes, spans: list[dict] | None) -> tuple[list[tuple[int, int]], bytes]:
    removed_spans = merge_spans(spans)
    return removed_spans, remove_spans(text, removed_spans)

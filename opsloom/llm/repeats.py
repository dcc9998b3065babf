"""Partition corpus suffixes into groups that fit in memory, co-locating identical windows.

A suffix's *window* is its first `length` symbols. Its *core* is the window's minimizer (the
substring with the smallest hash), so identical windows have the same core at the same offset. The
suffix's variable-length prefix up to the end of that core determines its group.

Adjacent suffixes usually share a core and are shuffled together as a *run*. This keeps the suffix
index cheap: only a few bytes are shuffled per suffix instead of a full window.

1. Count cores. A run with a unique core contains no repeats and is never shuffled.
2. Split cores with too many distinct runs by extending their prefixes until the groups fit.
3. Deduplicate runs before the shuffle, so a passage's cost is independent of its frequency.
4. Find each group's repeated windows with the caller's index and join them back to their documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from opsloom.llm.batches import (
    changes,
    flat_map,
    flatten_binary_array,
    map_batches,
    sizes_to_offsets,
    iter_rows,
)
from opsloom.llm.corpus import (
    KEY,
    document_key,
    materialize,
    materialize_and_count,
    text_bytes,
)
from opsloom.llm.hashing import (
    MAX_POSITIONS,
    find_minimizer_positions,
    compute_rolling_hashes,
)
from opsloom.operators.joins import lookup
from opsloom.operators.projection import union_by_name

SPANS_TYPE = "array<struct<start:int,end:int>>"
RUNS_PER_GROUP = 4096
_WINDOWS_PER_BATCH = MAX_POSITIONS // 8
_SPLIT_FACTOR = 8
_RUN_SCHEMA = (
    "_id long, _digest long, start int, last_start int, copies long, "
    "core long, run_id binary, lead int, run binary"
)


@dataclass(frozen=True)
class WindowConfig:
    """Sliding-window settings: a `symbols` encoder, its `dtype` and the minimum repeat `length`.

    A core may start at any of the first `reach` symbols of a window.
    """

    symbols: Callable[[bytes], np.ndarray]
    dtype: type
    length: int
    reach: int

    @classmethod
    def of(
        cls, symbols: Callable[[bytes], np.ndarray], dtype: type, length: int
    ) -> WindowConfig:
        """Create a config whose cores are about a fifth of the window length.

        Cores of this size rarely match by chance but are still shared by many adjacent windows.
        """
        if length < 1:
            raise ValueError("A repeat must be at least one symbol long.")
        return cls(symbols, dtype, length, max(1, length * 4 // 5))

    @property
    def core_length(self) -> int:
        """The number of symbols in a core."""
        return self.length - self.reach + 1


class RunGroup:
    """The distinct runs for a group of cores, with suffixes indexed in run order."""

    def __init__(self, table: pa.Table, windows: WindowConfig) -> None:
        self.length = windows.length
        self.symbols, self.offsets = flatten_binary_array(
            table["run"].combine_chunks(), windows.dtype
        )
        # Per run: its core, the core's offset within the run, and the run's first occurrence.
        self.core = table["core"].to_numpy()
        self.lead = table["lead"].to_numpy()
        first_occurrence = [field.to_numpy() for field in table["first"].flatten()]
        self.first_id, self.first_digest, self.first_start = first_occurrence
        self.suffix_counts = np.diff(self.offsets) - self.length + 1
        self.suffix_offsets = sizes_to_offsets(self.suffix_counts)
        # Per suffix: its run index and its offset within that run.
        self.run = np.repeat(np.arange(len(table)), self.suffix_counts)
        self.place = np.arange(len(self.run)) - self.suffix_offsets[self.run]


def find_repeated_spans(
    docs: DataFrame,
    windows: WindowConfig,
    mark_repeats: Callable[[RunGroup], np.ndarray],
    is_duplicate: Column,
    runs_per_group: int,
) -> DataFrame:
    """Return the possibly overlapping `removed` symbol spans for each document `KEY` with repeats.

    `mark_repeats` flags each suffix in a group whose window should be removed from its run's first
    occurrence. `is_duplicate` selects occurrences to remove entirely. It can reference the
    occurrence's `KEY` and `start`, the same three fields of the `first` occurrence, and the `total`
    occurrence count.
    """
    texts = docs.select(*document_key(), text_bytes().alias("text"))
    runs, n_runs = _split_skewed_cores(
        *_find_shared_runs(texts, windows), windows, runs_per_group
    )
    distinct_runs = runs.groupBy("run_id", "core", "lead").agg(
        F.any_value("run").alias("run"),
        F.min(F.struct(*KEY, "start")).alias("first"),
        F.sum("copies").alias("total"),
    )

    def find_group_spans(table: pa.Table) -> pa.Table:
        group = RunGroup(table, windows)
        spans = _spans_by_run(group, mark_repeats(group))
        return table.select(["run_id", "first", "total"]).append_column("spans", spans)

    run_spans = (
        distinct_runs.withColumn(
            "group", F.pmod("core", F.lit(n_runs // runs_per_group + 1))
        )
        .groupBy("group")
        .applyInArrow(
            find_group_spans,
            "run_id binary, first struct<_id:long,_digest:long,start:int>, "
            f"total long, spans {SPANS_TYPE}",
        )
    )
    run_length = (F.length("run") / np.dtype(windows.dtype).itemsize).cast("int")
    full_span = F.array(F.struct(F.lit(0).alias("start"), F.col("size").alias("end")))
    doc_span = F.struct(
        (F.col("start") + F.col("span.start")).alias("start"),
        (F.col("last_start") + F.col("span.end")).alias("end"),
    )
    return materialize(
        runs.select(*KEY, "start", "last_start", "run_id", run_length.alias("size"))
        .transform(lookup, run_spans, ["run_id"], "inner")
        .withColumn(
            "span", F.explode(F.when(is_duplicate, full_span).otherwise(F.col("spans")))
        )
        .groupBy(*KEY)
        .agg(F.collect_set(doc_span).alias("removed"))
    )


def merge_spans(spans: Iterable[dict] | None) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent `spans` into sorted, disjoint (start, end) pairs."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove byte ranges from `text`. `spans` must be sorted and disjoint."""
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _find_shared_runs(texts: DataFrame, windows: WindowConfig) -> tuple[DataFrame, int]:
    """Return the runs whose core occurs more than once, and their count.

    Excluding unique cores instead of selecting shared ones avoids a potentially skewed join on core.
    """
    schema = "_id long, _digest long, start long, hash long"
    unique_run_starts = materialize(
        map_batches(texts, partial(_list_cores, windows), schema)
        .groupBy("hash")
        .agg(
            F.count("*").alias("n"),
            *[F.min(name).alias(name) for name in (*KEY, "start")],
        )
        .filter("n = 1")
        .groupBy(*KEY)
        .agg(F.collect_list(F.col("start").cast("int")).alias("lone"))
    )
    shared_runs = flat_map(
        texts.join(unique_run_starts, KEY, "left"),
        partial(_extract_runs, windows),
        _RUN_SCHEMA,
    )
    return materialize_and_count(shared_runs)


def _find_runs(
    symbols: np.ndarray, windows: WindowConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield run starts, run ends, core starts and core hashes for each chunk of a text."""
    for offset in range(0, len(symbols) - windows.length + 1, _WINDOWS_PER_BATCH):
        chunk = symbols[offset : offset + _WINDOWS_PER_BATCH + windows.length - 1]
        hashes = compute_rolling_hashes(chunk, windows.core_length)
        cores = find_minimizer_positions(hashes, windows.reach)
        starts = np.flatnonzero(changes(cores))
        ends = np.concatenate([starts[1:], [len(cores)]]) + (
            offset + windows.length - 1
        )
        yield offset + starts, ends, offset + cores[starts], hashes[cores[starts]].view(
            np.int64
        )


def _list_cores(
    windows: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    buffer, n_buffered = [], 0
    for doc_id, digest, text in (
        row for batch in batches for row in iter_rows(batch.columns)
    ):
        for starts, _, _, hashes in _find_runs(windows.symbols(text), windows):
            if n_buffered > _WINDOWS_PER_BATCH:
                yield list(np.concatenate(buffer, axis=1))
                buffer, n_buffered = [], 0
            columns = np.empty((4, len(starts)), np.int64)
            columns[0], columns[1], columns[2], columns[3] = (
                doc_id,
                digest,
                starts,
                hashes,
            )
            buffer.append(columns)
            n_buffered += len(starts)
    if buffer:
        yield list(np.concatenate(buffer, axis=1))


def _extract_runs(
    windows: WindowConfig, doc_id: int, digest: int, text: bytes, lone: list[int] | None
) -> Iterator[tuple]:
    """Yield one row per run occurrence, skipping unique-core runs whose start is in `lone`.

    In periodic text, a run recurs every period. After its first occurrence, occurrences at most one
    window length apart are merged into one row, since their removed ranges form a single span.
    """
    symbols = windows.symbols(text)
    skipped_starts = set(lone or ())
    for starts, ends, cores, _ in _find_runs(symbols, windows):
        occurrences_by_run: dict[tuple, list[tuple[int, int, int]]] = {}
        for start, end, core in zip(starts.tolist(), ends.tolist(), cores.tolist()):
            if start in skipped_starts:
                continue
            occurrences = occurrences_by_run.setdefault(
                _build_run_fields(symbols[start:end], core - start, windows), []
            )
            if len(occurrences) > 1 and start - occurrences[-1][1] <= windows.length:
                occurrences[-1] = occurrences[-1][0], start, occurrences[-1][2] + 1
            else:
                occurrences.append((start, start, 1))
        for run_fields, occurrences in occurrences_by_run.items():
            yield from (
                (doc_id, digest, *occurrence, *run_fields) for occurrence in occurrences
            )


def _build_run_fields(
    run: np.ndarray, core_offset: int, windows: WindowConfig
) -> tuple[int, bytes, int, bytes]:
    """Return the values of the `core`, `run_id`, `lead` and `run` columns."""
    run_bytes = run.tobytes()
    core_bytes = run[core_offset : core_offset + windows.core_length].tobytes()
    run_id = xxh3_128_digest(run_bytes, seed=windows.reach << 32 | core_offset)
    return xxh3_64_intdigest(core_bytes) >> 1, run_id, core_offset, run_bytes


def _split_skewed_cores(
    runs: DataFrame, n_runs: int, windows: WindowConfig, limit: int
) -> tuple[DataFrame, int]:
    """Split runs until no core has more than `limit` distinct runs or `reach` drops to 1.

    Return the resulting runs and an upper bound on their count.
    """
    unskewed_dfs = []
    while windows.reach > 1:
        run_counts = runs.groupBy("core").agg(F.count_distinct("run_id").alias("n"))
        skewed_cores, n_skewed = materialize_and_count(
            run_counts.filter(F.col("n") > limit).select("core")
        )
        if not n_skewed:
            break
        windows = replace(windows, reach=ceil(windows.reach / _SPLIT_FACTOR))
        unskewed_dfs.append(runs.join(skewed_cores, "core", "left_anti"))
        skewed_runs = runs.join(skewed_cores, "core", "left_semi").select(*runs.columns)
        runs, n_split_runs = materialize_and_count(
            flat_map(skewed_runs, partial(_split_run, windows), _RUN_SCHEMA)
        )
        n_runs += n_split_runs
    return union_by_name(runs, *unskewed_dfs), n_runs


def _split_run(windows: WindowConfig, *row) -> Iterator[tuple]:
    """Split a run using the reduced `windows.reach`, so that its suffixes share longer cores.

    Split points are at fixed offsets from the original core, so identical windows stay co-located.
    """
    doc_id, digest, start, last_start, copies, _, _, core_offset, run = row
    symbols = np.frombuffer(run, windows.dtype)
    for core in range(core_offset, -1, -windows.reach):
        first = max(core - windows.reach + 1, 0)
        last = min(core, len(symbols) - windows.length)
        if first <= last:
            run_fields = _build_run_fields(
                symbols[first : last + windows.length], core - first, windows
            )
            yield doc_id, digest, start + first, last_start + first, copies, *run_fields


def _spans_by_run(group: RunGroup, is_repeated: np.ndarray) -> pa.ListArray:
    """Return the symbol spans covered by consecutive repeated windows in each run."""
    is_segment_start = changes(group.run) | changes(is_repeated)
    first = np.flatnonzero(is_repeated & is_segment_start)
    last = np.flatnonzero(is_repeated & np.roll(is_segment_start, -1))
    bounds = group.place[first], group.place[last] + group.length
    spans = pa.StructArray.from_arrays(
        [bound.astype(np.int32) for bound in bounds], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(first, group.suffix_offsets), spans)

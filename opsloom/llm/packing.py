"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing for variable-sized bins (Kang and Park, "Algorithms for the Variable Sized
Bin Packing Problem", 2003). A document is split only if it exceeds the maximum sequence length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsloom.llm.batches import configure_workers
from opsloom.llm.corpus import materialize

# Training cost by sequence length: fixed overhead + per-token cost + quadratic attention cost.
SEQUENCE_COSTS = {
    size: 64 + size + size**2 / 65536 for size in (512, 1024, 2048, 4096, 8192)
}
CHUNKS_PER_SHARD = 10_000
_PLACEMENT_COLUMNS = (
    "doc_id",
    "start",
    "n_tokens",
    "sequence_id",
    "offset",
    "capacity",
)


def plan_sequences(
    docs: DataFrame,
    length: Column,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    *,
    shard_pieces: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign each document's `length` tokens to sequences, aiming to minimize total `costs`.

    Each output row places `n_tokens` tokens of `doc_id`, beginning at `start`, at `offset` in
    sequence `sequence_id` of length `capacity`. Every token is placed exactly once, and duplicate
    input rows are placed separately. A document with a null or non-positive length gets one row
    with zero tokens and no sequence.

    Chunks are hash-partitioned into shards of about `shard_pieces` chunks and packed independently.
    Shards have the same length distribution, so the overhead is about one partially filled sequence
    per shard.
    """
    doc_lengths = docs.select(
        F.col("doc_id").cast("long"), length.cast("long").alias("length")
    )
    return _place(_numbered(doc_lengths), costs, shard_pieces).select(
        *_PLACEMENT_COLUMNS
    )


def pack_sequences(
    docs: DataFrame,
    ids: Column,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    *,
    pad_id: int,
    shard_pieces: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Pack the token `ids` of `docs` into sequences, using the same layout as `plan_sequences`.

    Returns one row per `sequence_id` with its `capacity`, its `ids` padded to that length with
    `pad_id`, and the `doc_ids` and start `offsets` of its chunks.
    """
    tokens = _numbered(docs.select(F.col("doc_id").cast("long"), ids.alias("ids")))
    plan = _place(
        tokens.withColumn("length", F.size("ids").cast("long")), costs, shard_pieces
    )
    # Split documents before the join to avoid copying a long document to each of its chunks.
    max_length = max(costs)
    starts = F.sequence(F.lit(0), F.size("ids") - 1, F.lit(max_length))
    chunked_ids = F.transform(
        starts, lambda start: F.slice("ids", start + 1, max_length)
    )
    chunks = tokens.filter(F.size("ids") > 0).select(
        "row", F.posexplode(chunked_ids).alias("start", "ids")
    )
    packed_ids = F.flatten("pieces.ids")
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("capacity") - F.size(packed_ids)).cast("int")
    )
    return (
        plan.join(
            chunks.withColumn("start", F.col("start") * max_length), ["row", "start"]
        )
        .groupBy("sequence_id", "capacity")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            )
        )
        .select(
            *("sequence_id", "capacity"),
            F.concat(packed_ids, padding).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, ...]:
    """Pack items in the order given; return the bin, offset and final bin capacity of each.

    Each item goes into the open bin with the least free space that fits it. If none fits, a new bin
    is opened at the sufficient capacity with the lowest cost per token. Finally, each bin is resized
    to the cheapest capacity that holds its contents.
    """
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    open_bins: list[tuple[int, int]] = []
    bin_loads, bin_ids, offsets = [], [], []
    for size in sizes:
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = next(capacity for capacity in by_unit_cost if capacity >= size)
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities = [
        next(capacity for capacity in by_cost if capacity >= load) for load in bin_loads
    ]
    return np.array(bin_ids), np.array(offsets), np.array(capacities)[bin_ids]


def _numbered(docs: DataFrame) -> DataFrame:
    return materialize(docs.withColumn("row", F.monotonically_increasing_id()))


def _place(docs: DataFrame, costs: Mapping[int, float], shard_pieces: int) -> DataFrame:
    if not costs or min(costs) < 1:
        raise ValueError(
            "Give the cost of at least one sequence length, and only positive ones."
        )
    max_length = max(costs)
    length = F.coalesce("length", F.lit(0))
    starts = F.sequence(
        F.lit(0).cast("long"), length - 1, F.lit(max_length).cast("long")
    )
    chunks = (
        docs.filter(length > 0)
        .withColumn("start", F.explode(starts))
        .withColumn("n_tokens", F.least(length - F.col("start"), F.lit(max_length)))
        .select("row", "doc_id", "start", "n_tokens")
    )
    num_shards = chunks.count() // shard_pieces + 1

    def pack_shard(shard: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in ("doc_id", "row", "start")]
        shard = shard.sort_by([("n_tokens", "descending"), *tie_breakers])
        bin_ids, offsets, capacities = pack_best_fit(
            shard["n_tokens"].to_numpy().tolist(), costs
        )
        placements = [
            bin_ids * num_shards + shard["shard"].to_numpy(),
            offsets,
            capacities,
        ]
        return pa.table(
            [*shard.drop_columns("shard").columns, *placements],
            ["row", *_PLACEMENT_COLUMNS],
        )

    configure_workers()
    empty_docs = docs.filter(length <= 0).selectExpr(
        "row", "doc_id", "0L AS start", "0L AS n_tokens"
    )
    return (
        chunks.withColumn(
            "shard", F.pmod(F.xxhash64("row", "start"), F.lit(num_shards))
        )
        .groupBy("shard")
        .applyInArrow(
            pack_shard,
            ", ".join(f"{name} long" for name in ("row", *_PLACEMENT_COLUMNS)),
        )
        .unionByName(empty_docs, allowMissingColumns=True)
    )

"""Near-duplicate detection using MinHash LSH with tensored banding.

Each document gets two small collections of half keys, and their Cartesian product gives its LSH
table keys (Christiani, "Fast Locality-Sensitive Hashing Frameworks for Approximate Near Neighbor
Search", 2019). This fills 256 tables from 64 MinHash values instead of 1,024. Documents that share
a key are candidates, and every edge is verified against the full shingle sets.

Buckets are never expanded into all pairs. Members are first compared with a representative pivot,
which resolves a large cluster of duplicates in linear time. Members left in different components
are then compared with those that share one of their rarest shingles (prefix filtering). These
comparisons run in tiles of bounded size and emit only the edges that connect two components.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from opsloom.llm.batches import flatten_binary_array, apply_scalar_udf
from opsloom.llm.components import find_connected_components
from opsloom.llm.corpus import (
    KEY,
    join_on_document_key,
    document_key,
    materialize,
    materialize_and_count,
    text_bytes,
)
from opsloom.llm.hashing import compute_rolling_hashes, word_hashes
from opsloom.operators.joins import lookup

SHINGLES_PER_BLOCK = 250_000
_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class MinHashConfig:
    """Shingling, similarity threshold and LSH banding settings.

    Documents match if their sets of `words`-word shingles have a Jaccard similarity of at least
    `percent` percent. Each collection has `halves` half keys of `minima` MinHash values each.
    """

    words: int = 5
    percent: int = 75
    halves: int = 16
    minima: int = 2

    @property
    def miss_probability(self) -> float:
        """The LSH false negative rate at exactly the threshold (4 in a million by default)."""
        half_miss_probability = (1 - (self.percent / 100) ** self.minima) ** self.halves
        return 1 - (1 - half_miss_probability) ** 2

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a text."""
        words = word_hashes(text.lower())
        hashes = np.sort(compute_rolling_hashes(words, min(self.words, len(words))))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def sketch(self, text: bytes) -> tuple[int, bytes, np.ndarray]:
        """Return the size, digest and LSH half keys of a text's shingle set."""
        shingles = self.shingles(text)
        signature = np.full(len(self._multipliers), 2**64 - 1, np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = self._multipliers * shingles[start : start + _SHINGLES_PER_BATCH]
            signature = np.minimum(signature, permuted.min(axis=1))
        half_keys = signature.reshape(-1, self.minima).sum(axis=1).view(np.int64)
        return len(shingles), xxh3_128_digest(shingles.tobytes()), half_keys

    def holds[T: (int, np.ndarray, Column)](
        self, overlap: T, size: T, other_size: T
    ) -> T:
        """Return whether two sets sharing `overlap` shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = range(2 * self.halves * self.minima)
        return np.array(
            [[xxh3_64_intdigest(b"", seed) | 1] for seed in seeds], np.uint64
        )


def group_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Group near-duplicate documents, adding `n_shingles`, `component_id` and `kept` columns.

    `component_id` is the smallest `doc_id` in the connected component, and is null only if all its
    ids are null. `kept` is true where `doc_id` equals `component_id`. Rows are matched on text,
    never on a shared id.

    Only A to Z are lowercased. A text shorter than the shingle size forms a single shingle. A text
    with no words has no shingles and forms its own group. `block_shingles` controls tile size and
    does not affect the result.
    """
    groups = _find_duplicate_groups(docs, config, block_shingles).select(
        *KEY, "n_shingles", "component_id"
    )
    return join_on_document_key(docs, groups).withColumn(
        "kept", F.expr("doc_id <=> component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per `group_near_duplicates` group, even if its smallest id is duplicated."""
    canonical_keys = (
        _find_duplicate_groups(docs, config, SHINGLES_PER_BLOCK)
        .filter("leads")
        .select(*KEY)
    )
    keyed_docs = docs.select(*document_key(), F.struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(KEY)
        .join(canonical_keys, KEY, "left_semi")
        .select("row.*")
    )


def _find_duplicate_groups(
    docs: DataFrame, config: MinHashConfig, block_shingles: int
) -> DataFrame:
    """Return `n_shingles`, `component_id` and a canonical-document flag, `leads`, per `KEY`."""
    sketch_schema = "n_shingles long, set_id binary, half_keys array<long>"
    sketch = apply_scalar_udf(config.sketch, sketch_schema, text_bytes()).alias(
        "sketch"
    )
    sketched_docs = docs.select(*document_key(), F.col("doc_id").cast("long"), sketch)
    sketches = materialize(sketched_docs.select(*KEY, "doc_id", "sketch.*"))
    # Collapse documents with identical shingle sets into one node.
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("set_id", "n_shingles")
        .agg(
            F.min(F.struct(*KEY, "doc_id")).alias("first"),
            F.any_value("half_keys").alias("keys"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    buckets = _build_lsh_buckets(nodes, config.halves)
    shingle_sets = _compute_shingle_sets(
        docs, nodes.join(buckets.select("node").distinct(), "node"), config
    )
    components = find_connected_components(
        materialize(_find_pivot_edges(buckets, shingle_sets, config))
    )
    if edges := _find_cross_component_edges(
        buckets, shingle_sets, components, config, block_shingles
    ):
        components = find_connected_components(components.union(edges))

    members = _with_component(nodes.select("node", "set_id", "first"), components)
    canonical_docs = members.groupBy("component").agg(F.min("first").alias("leader"))
    canonical_by_set = lookup(members, canonical_docs, ["component"]).select(
        "set_id", "leader"
    )
    current_doc = F.struct(*KEY, "doc_id")
    canonical_doc = F.coalesce("leader", current_doc)
    return materialize(
        lookup(
            sketches.drop("half_keys").distinct(), canonical_by_set, ["set_id"]
        ).select(
            *KEY,
            "n_shingles",
            canonical_doc["doc_id"].alias("component_id"),
            canonical_doc.eqNullSafe(current_doc).alias("leads"),
        )
    )


def _build_lsh_buckets(nodes: DataFrame, keys_per_side: int) -> DataFrame:
    """Return a row per `key` and `node` in multi-member buckets, with bucket `size` and `pivot`.

    A key can be shared only if both its halves are, so unique half keys are filtered out first. The
    pivot is the member with the most frequent half keys, which in a cluster of near-duplicates is
    the least edited copy.
    """
    half_keys = nodes.select("node", F.posexplode("keys").alias("place", "half"))
    shared_half_keys = (
        half_keys.groupBy("half")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    members = materialize(
        lookup(half_keys, shared_half_keys, ["half"], "inner")
        .groupBy("node")
        .agg(
            F.collect_list(F.when(F.col("place") < keys_per_side, F.col("half"))).alias(
                "left"
            ),
            F.collect_list(
                F.when(F.col("place") >= keys_per_side, F.col("half"))
            ).alias("right"),
            F.sum("holders").alias("typical"),
        )
        .withColumn("left", F.explode("left"))
        .withColumn("right", F.explode("right"))
        .select(F.xxhash64("left", "right").alias("key"), "node", "typical")
    )
    pivots = members.groupBy("key").agg(
        F.count("*").alias("size"),
        F.max(F.struct("typical", "node"))["node"].alias("pivot"),
    )
    return materialize(
        lookup(members.drop("typical"), pivots.filter("size > 1"), ["key"], "inner")
    )


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Compute each node's `shingles`, serialized as 8 bytes per hash."""

    def serialize_shingles(text: bytes) -> bytes:
        return config.shingles(text).tobytes()

    texts = docs.select(*document_key(), text_bytes().alias("text"))
    node_texts = texts.join(nodes.select("first.*", "node", "n_shingles"), KEY)
    shingles = apply_scalar_udf(serialize_shingles, "binary", F.col("text"))
    return materialize(
        node_texts.dropDuplicates(["node"]).select(
            "node", "n_shingles", shingles.alias("shingles")
        )
    )


def _find_pivot_edges(
    buckets: DataFrame, shingle_sets: DataFrame, config: MinHashConfig
) -> DataFrame:
    def is_similar(shingles: bytes, pivot_shingles: bytes) -> bool:
        pair = np.frombuffer(shingles, np.uint64), np.frombuffer(
            pivot_shingles, np.uint64
        )
        return config.holds(
            len(np.intersect1d(*pair, assume_unique=True)), *map(len, pair)
        )

    candidates = buckets.filter("node <> pivot").select("node", "pivot").distinct()
    return (
        candidates.join(shingle_sets.select("node", "shingles"), "node")
        .join(shingle_sets.selectExpr("node AS `pivot`", "shingles AS others"), "pivot")
        .filter(
            apply_scalar_udf(is_similar, "boolean", F.col("shingles"), F.col("others"))
        )
        .select("node", "pivot")
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_cross_component_edges(
    buckets: DataFrame,
    shingle_sets: DataFrame,
    components: DataFrame,
    config: MinHashConfig,
    block_shingles: int,
) -> DataFrame | None:
    """Return edges between `components` that the pivots missed, or None if no candidates remain."""
    members = buckets.filter("size > 2 AND node <> pivot").select("key", "node")
    unresolved_members = _filter_multi_component_buckets(
        _with_component(members, components)
    )
    candidates, num_candidates = materialize_and_count(
        unresolved_members.select("node", "component").distinct()
    )
    if not num_candidates:
        return None
    shingle_sets = materialize(shingle_sets.join(candidates, "node"))
    # The same documents co-occur under many shingles, so search all that overlap as one cluster.
    overlaps = _filter_multi_component_buckets(
        materialize(_select_prefix_shingles(shingle_sets, config))
    )
    clusters = find_connected_components(overlaps.select("node", "hub")).toDF(
        "node", "crowd"
    )
    cluster_id = F.coalesce("crowd", "node")
    tiles = _assign_tiles(
        shingle_sets.join(clusters, "node", "left").withColumn("crowd", cluster_id),
        block_shingles,
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(tile, config)

    edges = tiles.groupBy("crowd", "low", "high").applyInArrow(
        find_edges, "one long, other long"
    )
    return materialize(edges)


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep `members` of multi-component buckets, adding each bucket's smallest node as `hub`."""
    multi_component_buckets = (
        members.groupBy("key")
        .agg(
            F.min("node").alias("hub"),
            (F.min("component") < F.max("component")).alias("divided"),
        )
        .filter("divided")
    )
    return lookup(members, multi_component_buckets.drop("divided"), ["key"], "inner")


def _select_prefix_shingles(
    shingle_sets: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Select each set's rarest shingles as `key`, enough that matching sets share at least one.

    This prefix filter separates documents that only quote the same passage, however common it is.
    """
    shingle_array = apply_scalar_udf(
        partial(np.frombuffer, dtype=np.int64), "array<long>", F.col("shingles")
    )
    node_shingles = shingle_sets.select(
        "node", "component", "n_shingles", F.explode_outer(shingle_array).alias("key")
    )
    shared_shingles = (
        node_shingles.groupBy("key")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("holders"), "key")
    )
    return (
        lookup(node_shingles, shared_shingles, ["key"], "inner")
        .withColumn("place", frequency_rank.cast("long"))
        .filter(100 * F.col("place") >= config.percent * F.col("n_shingles"))
        .select("key", "node", "component")
    )


def _assign_tiles(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Split each cluster (`crowd`) into blocks and replicate them to their (`low`, `high`) tiles.

    Blocks of a cluster's largest component are numbered last and never paired with each other.
    """
    component_sizes = candidates.groupBy("crowd", "component").agg(
        F.sum("n_shingles").alias("size")
    )
    layout = component_sizes.groupBy("crowd").agg(
        F.max(F.struct("size", "component"))["component"].alias("largest"),
        F.ceil(F.max("size") / block_shingles).alias("inner"),
        F.ceil((F.sum("size") - F.max("size")) / block_shingles).alias("outer"),
    )
    largest_blocks = F.col("inner")
    other_blocks = F.col("outer")
    node_hash = F.xxhash64("node")
    in_largest = F.col("component") == F.col("largest")
    block = F.when(
        in_largest, other_blocks + F.pmod(node_hash, largest_blocks)
    ).otherwise(F.pmod(node_hash, other_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, other_blocks).otherwise(other_blocks + largest_blocks) - 1,
    )
    return (
        lookup(candidates, layout.filter(other_blocks > 0), ["crowd"], "inner")
        .select("*", block.alias("block"), F.explode(paired_blocks).alias("partner"))
        .select(
            *("crowd", "block", "component", "shingles"),
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
        )
    )


def _find_edges_in_tile(tile: pa.Table, config: MinHashConfig) -> pa.Table:
    """Compare the `low` block's sets with the whole tile and return edges that merge components."""
    shingles, offsets = flatten_binary_array(
        tile["shingles"].combine_chunks(), np.uint64
    )
    unique_shingles, codes = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    component = tile["component"].to_numpy().copy()
    src, dst = [], []
    for row in np.flatnonzero(tile["block"].to_numpy() == tile["low"].to_numpy()):
        in_current_set = np.zeros(len(unique_shingles), bool)
        in_current_set[codes[offsets[row] : offsets[row + 1]]] = True
        overlap = np.add.reduceat(in_current_set[codes], offsets[:-1], dtype=np.int64)
        is_new_match = config.holds(overlap, sizes, sizes[row]) & (
            component != component[row]
        )
        matched_components = np.unique(component[is_new_match]).tolist()
        src += [component[row]] * len(matched_components)
        dst += matched_components
        component[np.isin(component, matched_components)] = component[row]
    return pa.table(
        {"one": pa.array(src, pa.int64()), "other": pa.array(dst, pa.int64())}
    )

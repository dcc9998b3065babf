"""Exact maximum inner product search (MIPS) with norm-based and SVD-based pruning.

Two upper bounds prune most candidates (Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval
in Recommender Systems", 2017). First, items are scanned by descending norm, and a query terminates
once the remaining norms are too small to reach its top k. Second, after rotating onto the singular
vectors, the inner product is at most the partial product over the leading axes plus the product of
the two residual norms, by the Cauchy-Schwarz inequality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsloom.llm.batches import changes, map_batches
from opsloom.llm.corpus import materialize, materialize_and_count
from opsloom.operators.joins import SizeAwareJoinSide
from opsloom.operators.ranks import with_global_row_index

# Caps the Gram matrix size. Further components are not rotated and count towards the residual.
_ROTATED_COMPONENTS = 512
# Bounds are relaxed by this fraction of the product of the norms, well above any rounding error.
_BOUND_TOLERANCE = 1e-6
_ITEMS_PER_BATCH = 256
_COMPONENTS_PER_BATCH = 2**20
_INT64_MAX = np.iinfo(np.int64).max


def find_top_k_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    leading_energy: float = 0.9,
    block_items: int = 16_384,
    block_queries: int = 2048,
) -> DataFrame:
    """Return the top `k` items per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `vector` columns. Ties are broken by ascending id. If there are
    fewer than `k` items, all are returned. Scores are exact longs (saturating on overflow) if both
    inputs hold integers, and doubles otherwise. Shorter vectors are treated as zero-padded. Rows
    with a null id, a null vector or a non-finite component are dropped. Duplicate rows count
    separately, but `skip_own_id` excludes all items with the query's id.

    The leading axes capture a `leading_energy` fraction of the items' total squared norm. Scoring
    runs in tiles of `block_queries` by `block_items`. These three settings do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    is_integral = all(
        "int" in df.select("vector").dtypes[0][1] for df in (queries, items)
    )
    element_type = "long" if is_integral else "double"
    queries, num_queries = materialize_and_count(
        _filter_valid_vectors(queries, element_type).withColumn(
            "query", F.monotonically_increasing_id()
        )
    )
    num_query_buckets = max(1, ceil(num_queries / block_queries))
    queries = queries.withColumn(
        "lane", F.pmod(F.xxhash64("query"), F.lit(num_query_buckets))
    )
    items = with_global_row_index(
        _filter_valid_vectors(items, element_type),
        [F.desc("length"), F.col("vec_id")],
        "place",
    )
    items = items.withColumn("block", F.expr(f"place div {block_items}"))
    search = _TopKSearch(
        _compute_top_singular_vectors(items, leading_energy), k, skip_own_id
    )

    def search_tiles(query_blocks: DataFrame, item_blocks: DataFrame) -> DataFrame:
        def search_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
            return search.best(tile_queries, tile_items)

        replicated_items = item_blocks.withColumn(
            "lane", F.explode(F.expr(f"sequence(0L, {num_query_buckets - 1}L)"))
        )
        tiles = query_blocks.groupBy("lane", "block").cogroup(
            replicated_items.groupBy("lane", "block")
        )
        schema = f"query long, query_id long, vec_id long, score {element_type}"
        return tiles.applyInArrow(search_tile, schema)

    # Seed each query's threshold from the highest-norm items, then prune blocks that cannot reach it.
    initial_queries = queries.selectExpr("*", "0L AS block", "double('-inf') AS floor")
    initial_matches = materialize(
        search_tiles(initial_queries, items.filter("block = 0"))
    )
    thresholds = initial_matches.groupBy("query").agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    remaining_items = items.filter("block > 0")
    block_max_norms = SizeAwareJoinSide(
        remaining_items.groupBy("block").agg(F.max("length").alias("longest")), "block"
    )
    matches = initial_matches
    if last_block := block_max_norms.rows.count():
        query_block_pairs = (
            queries.join(thresholds, "query", "left")
            .withColumn("floor", F.expr("coalesce(double(floor), double('-inf'))"))
            .withColumn("block", F.explode(F.expr(f"sequence(1L, {last_block}L)")))
            .transform(block_max_norms.join_to)
            .filter(
                F.col("length") * F.col("longest") * (1 + _BOUND_TOLERANCE)
                >= F.col("floor")
            )
        )
        matches = initial_matches.unionByName(
            search_tiles(query_block_pairs, remaining_items)
        )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(rows: DataFrame, element_type: str) -> DataFrame:
    """Return `vec_id`, `vector` and `length` (L2 norm) for rows with an id and a finite norm."""
    vector = F.col("vector").cast(f"array<{element_type}>")
    squared_norm = F.aggregate(
        vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    with_norms = rows.select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.sqrt(squared_norm).alias("length"),
    )
    return with_norms.filter(
        F.col("vec_id").isNotNull() & (F.col("length") < float("inf"))
    )


def _compute_top_singular_vectors(
    items: DataFrame, energy_fraction: float
) -> np.ndarray:
    """Compute the items' top right singular vectors, as columns, from their summed Gram matrix."""
    width = min(items.agg(F.max(F.size("vector"))).first()[0] or 1, _ROTATED_COMPONENTS)

    def compute_partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        gram = np.zeros((width, width))
        for batch in batches:
            vectors = _to_matrix(batch["vector"], width)[:, :width].astype(float)
            gram += vectors.T @ vectors
        nonzero_indices = np.flatnonzero(gram)
        yield [nonzero_indices, gram.ravel()[nonzero_indices]]

    gram = np.zeros((width, width))
    partial_grams = map_batches(
        items.select("vector"), compute_partial_gram, "cell long, value double"
    )
    for flat_index, value in partial_grams.groupBy("cell").sum("value").collect():
        gram.flat[flat_index] = value
    _, energies, axes = np.linalg.svd(gram, hermitian=True)
    return axes[
        : np.searchsorted(np.cumsum(energies), energy_fraction * energies.sum()) + 1
    ].T


def _to_matrix(vectors: pa.ListArray, min_width: int) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    mask = np.arange(sizes.max(initial=min_width)) < sizes[:, None]
    matrix = np.zeros(mask.shape, values.dtype)
    matrix[mask] = values
    return matrix


class _VectorBlock:
    """A tile's query or item vectors, with the norms and projections used for pruning."""

    def __init__(self, table: pa.Table, axes: np.ndarray) -> None:
        self.ids = table["vec_id"].to_numpy()
        self.lengths = table["length"].to_numpy()
        self.values = _to_matrix(table["vector"].combine_chunks(), len(axes))
        projections = self.values[:, : len(axes)] @ axes
        residual_norms = np.sqrt(
            self.lengths**2 * (1 + _BOUND_TOLERANCE) - (projections**2).sum(axis=1)
        )
        # The inner product of two of these rows is an upper bound on that of the original vectors.
        self.outline = np.column_stack([projections, residual_norms])


@dataclass(frozen=True)
class _TopKSearch:
    axes: np.ndarray
    k: int
    skip_own_id: bool

    def best(self, query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        """Return up to `k` top items per query that meet its score threshold (`floor`)."""
        queries = _VectorBlock(query_table, self.axes)
        items = _VectorBlock(item_table.sort_by("place"), self.axes)
        thresholds = query_table["floor"].to_numpy().copy()
        top_k = np.zeros(0, np.int64), items.ids[:0], np.zeros(0, items.values.dtype)
        for start in range(0, len(item_table), _ITEMS_PER_BATCH):
            active = np.flatnonzero(
                queries.lengths * items.lengths[start] * (1 + _BOUND_TOLERANCE)
                >= thresholds
            )
            if not len(active):
                break
            upper_bounds = (
                queries.outline[active]
                @ items.outline[start : start + _ITEMS_PER_BATCH].T
            )
            row, column = np.nonzero(upper_bounds >= thresholds[active, None])
            query_indices = active[row]
            item_indices = start + column
            scores = _products(queries, query_indices, items, item_indices)
            is_candidate = scores >= thresholds[query_indices]
            if self.skip_own_id:
                is_candidate &= queries.ids[query_indices] != items.ids[item_indices]
            candidates = (
                query_indices[is_candidate],
                items.ids[item_indices[is_candidate]],
                scores[is_candidate],
            )
            top_k = self._keep_best(
                *map(np.concatenate, zip(top_k, candidates)), thresholds
            )
        query_indices, vec_ids, scores = top_k
        columns = [
            query_table["query"].take(query_indices),
            queries.ids[query_indices],
            vec_ids,
            scores,
        ]
        return pa.table(columns, ["query", "query_id", "vec_id", "score"])

    def _keep_best(
        self,
        query: np.ndarray,
        vec_id: np.ndarray,
        score: np.ndarray,
        floor: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the top `k` entries per query, updating `floor` in place for those that have `k`."""
        order = np.lexsort((vec_id, -score, query))
        positions = np.arange(len(order))
        rank = positions - np.maximum.accumulate(
            np.where(changes(query[order]), positions, 0)
        )
        kth_indices = order[rank == self.k - 1]
        top_indices = order[rank < self.k]
        floor[query[kth_indices]] = score[kth_indices]
        return query[top_indices], vec_id[top_indices], score[top_indices]


def _products(
    queries: _VectorBlock, query: np.ndarray, items: _VectorBlock, item: np.ndarray
) -> np.ndarray:
    """Compute exact inner products for query-item pairs in the original coordinates."""
    width = min(queries.values.shape[1], items.values.shape[1])
    scores = np.empty(len(query), items.values.dtype)
    batch_size = _COMPONENTS_PER_BATCH // width + 1
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(query), batch_size)
    ):
        pairs = queries.values[query[batch], :width], items.values[item[batch], :width]
        scores[batch] = np.einsum("ij,ij->i", *pairs)
        if (
            scores.dtype.kind == "i"
            and queries.lengths.max() * items.lengths[0] >= _INT64_MAX
        ):
            float_scores = np.einsum("ij,ij->i", *pairs, dtype=float)
            (
                scores[batch][float_scores >= _INT64_MAX],
                scores[batch][float_scores <= -_INT64_MAX],
            ) = (_INT64_MAX, -_INT64_MAX)
    return scores

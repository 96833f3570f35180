"""Exact top-k search over integer vectors, pruned by multi-resolution segment statistics.

For two vectors split into segments of length n, the squared distance is bounded below by the sum
over segments of ``n * ((mean_x - mean_q) ** 2 + (std_x - std_q) ** 2)`` (Hwang, Han and Ahn, 2012).
Shorter segments give a tighter bound. A candidate is pruned at the first resolution whose bound
shows that it cannot beat the query's current k-th best; only the remaining candidates are scored.
The bound also applies to inner products, since ``2 x.q = |x|^2 + |q|^2 - |x - q|^2``.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from viewguard.llm.tasks import ship_package

INNER_PRODUCT = "inner_product"
SQUARED_DISTANCE = "squared_distance"
SEGMENT_LENGTHS = (64, 16, 4, 2)
BLOCK_COMPONENTS = 2**21

_QUERIES_AT_ONCE = 128
_ROWS_AT_ONCE = 1024
_COMPONENTS_AT_ONCE = 2**16
# Above this fraction of remaining pairs, a dense matrix product computes the bounds fastest.
_DENSE_SHARE = 0.02
_LARGEST_SCORE = 2**63 - 1


class _VectorBlock(NamedTuple):
    """Vectors sorted by id, with their squared norms and coarse-to-fine segment statistics."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    statistics: list[np.ndarray]

    def part(self, start: int, length: int) -> _VectorBlock:
        rows = slice(start, start + length)
        levels = [level[rows] for level in self.statistics]
        return _VectorBlock(
            self.ids[rows], self.vectors[rows], self.norms[rows], levels
        )


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``; null if any is null, infinite or NaN."""
    all_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def compute_segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled to lower-bound vector distances."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % length)))
    segments = padded.reshape(len(vectors), -1, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def search_top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    metric: str = INNER_PRODUCT,
    skip_own_id: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Each is hash-partitioned into blocks of
    about ``block_components`` values. A task searches one row block for one query block, and the
    per-block results are merged for each query. Rows are ranked by highest inner product or lowest
    squared distance, with ties broken by the smaller id.

    Rows with a null id, vector or component are excluded. Shorter vectors are zero-padded, and
    scores saturate at 64 bits. Duplicate rows are separate candidates, and queries with the same id
    share one result list. Other columns are ignored; if either input is empty, so is the output.
    """
    if metric not in (INNER_PRODUCT, SQUARED_DISTANCE) or k < 1:
        raise ValueError(
            f"k must be positive, and metric {INNER_PRODUCT} or {SQUARED_DISTANCE}"
        )
    spark = rows.sparkSession
    ship_package(spark)
    queries = _filter_valid_vectors(queries).distinct()
    rows = _filter_valid_vectors(rows)
    num_query_blocks = _compute_num_blocks(queries, block_components)
    min_row_blocks = math.ceil(spark.sparkContext.defaultParallelism / num_query_blocks)
    num_row_blocks = max(_compute_num_blocks(rows, block_components), min_row_blocks)

    def group_by_block_pair(
        table: DataFrame,
        key: str,
        num_blocks: int,
        other_key: str,
        num_other_blocks: int,
    ):
        other_block_id = explode(sequence(lit(0), lit(num_other_blocks - 1)))
        block_id = pmod(F.hash("vec_id"), lit(num_blocks))
        return table.select(
            "*", block_id.alias(key), other_block_id.alias(other_key)
        ).groupBy("q", "r")

    def search(query_table: pa.Table, row_table: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if query_table.num_rows and row_table.num_rows:
            query_block, row_block = _build_blocks(query_table, row_table)
            for start in range(0, len(query_block.ids), _QUERIES_AT_ONCE):
                query_batch = query_block.part(start, _QUERIES_AT_ONCE)
                results.append(
                    _search_block(query_batch, row_block, k, metric, skip_own_id)
                )
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    local_top_k = (
        group_by_block_pair(queries, "q", num_query_blocks, "r", num_row_blocks)
        .cogroup(group_by_block_pair(rows, "r", num_row_blocks, "q", num_query_blocks))
        .applyInArrow(search, "query_id LONG, vec_id LONG, score LONG")
    )
    score_order = desc("score") if metric == INNER_PRODUCT else asc("score")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(score_order, "vec_id")
    )
    ranked = local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _filter_valid_vectors(table: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return table.filter(is_valid).select(
        col("vec_id").cast("long").alias("vec_id"),
        col("vector").cast("array<long>").alias("vector"),
    )


def _compute_num_blocks(table: DataFrame, block_components: int) -> int:
    """Compute the block count from the maximum dimension, since shorter vectors are padded."""
    count, max_dim = table.agg(F.count("*"), F.max(size("vector"))).first()
    return max(1, math.ceil(count * (max_dim or 1) / block_components))


def _build_blocks(*tables: pa.Table) -> list[_VectorBlock]:
    max_dim = max(
        1, *(pc.max(pc.list_value_length(table["vector"])).as_py() for table in tables)
    )
    blocks = []
    for table in (table.sort_by("vec_id") for table in tables):
        vectors = np.zeros((table.num_rows, max_dim), np.int64)
        value_mask = (
            np.arange(max_dim)
            < pc.list_value_length(table["vector"]).to_numpy()[:, None]
        )
        vectors[value_mask] = pc.list_flatten(table["vector"]).to_numpy()
        floats = vectors.astype(float)
        levels = [
            compute_segment_statistics(floats, min(length, max_dim))
            for length in SEGMENT_LENGTHS
        ]
        blocks.append(
            _VectorBlock(
                table["vec_id"].to_numpy(), vectors, (floats**2).sum(axis=1), levels
            )
        )
    return blocks


def _search_block(
    queries: _VectorBlock, rows: _VectorBlock, k: int, metric: str, skip_own_id: bool
) -> np.ndarray:
    """Return the query ids, row ids and scores of the top k rows for each query.

    A *cost* is a score signed so that lower is better. Rows are scanned in ascending id order, in
    batches of increasing size, so a later row displaces an earlier one only at a strictly lower cost.
    """
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), np.inf)
    start = 0
    while start < len(rows.ids):
        batch = rows.part(start, min(max(start, k), _ROWS_AT_ONCE))
        start += len(batch.ids)
        query, row = _prune_candidate_pairs(
            queries, batch, thresholds, metric, skip_own_id
        )
        cost = _exact_costs(queries, batch, query, row, metric)
        candidates = np.array([batch.ids[row], cost, query])[
            :, cost <= thresholds[query]
        ]
        top_k = np.hstack([top_k, candidates])
        top_k = top_k[:, np.lexsort(top_k)]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[2], top_k[2])
        thresholds[top_k[2, rank == k - 1]] = top_k[1, rank == k - 1]
        top_k = top_k[:, rank < k]
    row_ids, costs, query = top_k
    return np.array(
        [queries.ids[query], row_ids, -costs if metric == INNER_PRODUCT else costs]
    )


def _prune_candidate_pairs(
    queries: _VectorBlock,
    rows: _VectorBlock,
    thresholds: np.ndarray,
    metric: str,
    skip_own_id: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of pairs that pass the bound check at every resolution."""
    norms = queries.norms[:, None] + rows.norms
    radius = (
        norms + 2 * thresholds[:, None]
        if metric == INNER_PRODUCT
        else thresholds[:, None]
    )
    # Distances are integers, so any improvement is at least 1. The last term allows for rounding.
    radius = radius - 1 + 1e-9 * (norms + 1)
    is_candidate = (
        queries.ids[:, None] != rows.ids if skip_own_id else np.ones(norms.shape, bool)
    )
    for query_stats, row_stats in zip(queries.statistics, rows.statistics):
        if np.count_nonzero(is_candidate) > _DENSE_SHARE * is_candidate.size:
            is_candidate &= norms - 2 * (query_stats @ row_stats.T) <= radius
        else:
            pairs = np.nonzero(is_candidate)
            is_candidate[pairs] = (
                norms[pairs]
                - 2 * _compute_inner_products(query_stats, row_stats, *pairs)
                <= radius[pairs]
            )
    return np.nonzero(is_candidate)


def _exact_costs(
    queries: _VectorBlock,
    rows: _VectorBlock,
    query: np.ndarray,
    row: np.ndarray,
    metric: str,
) -> np.ndarray:
    def compute_costs(query_vectors: np.ndarray, row_vectors: np.ndarray) -> np.ndarray:
        products = _compute_inner_products(query_vectors, row_vectors, query, row)
        if metric == INNER_PRODUCT:
            return -products
        return (
            (query_vectors**2).sum(axis=1)[query]
            + (row_vectors**2).sum(axis=1)[row]
            - 2 * products
        )

    if 4 * (queries.norms.max() + rows.norms.max()) < _LARGEST_SCORE:
        return compute_costs(queries.vectors, rows.vectors)
    unclipped = compute_costs(
        queries.vectors.astype(object), rows.vectors.astype(object)
    )
    return unclipped.clip(-_LARGEST_SCORE, _LARGEST_SCORE).astype(np.int64)


def _compute_inner_products(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute ``left[a[i]] @ right[b[i]]`` for each i, in batches to limit memory use."""
    products = np.zeros(len(a), left.dtype)
    batch_size = max(1, _COMPONENTS_AT_ONCE // left.shape[1])
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(a), batch_size)
    ):
        products[batch] = np.einsum("ij,ij->i", left[a[batch]], right[b[batch]])
    return products

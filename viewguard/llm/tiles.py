"""Per-tile LSH candidate generation and exact verification for the similarity join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewguard.llm.forest import LSHForest
from viewguard.llm.tasks import compute_shingle_sets
from viewguard.llm.text import distinct, count_in_sorted

_MATRIX_COLUMNS = 2048
_FEW_PAIRS_PER_SET = 4


def verify_tiles(tiles: DataFrame, forest: LSHForest, shingle_words: int) -> DataFrame:
    """Verify candidate pairs and return one row per tile and linked ``node``.

    ``links`` counts the node's similar documents, and ``leader`` is the smallest reachable node.

    Each input row holds a shingle set's ``node``, ``copies``, ``text`` and ``block`` in the tile
    formed by blocks ``low`` and ``high``. If those differ, only cross-block pairs are compared.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes, copies, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        shingle_sets = compute_shingle_sets(
            tile["text"].combine_chunks(), shingle_words
        )
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        order_keys = nodes if tile["low"][0] == tile["high"][0] else blocks
        passes_size_filter = sizes[:, None] / sizes >= forest.threshold
        eligible = (
            (order_keys[:, None] < order_keys)
            & passes_size_filter
            & passes_size_filter.T
        )
        signatures = np.array(
            [forest.signature(shingle_set) for shingle_set in shingle_sets]
        )
        left, right = np.nonzero(forest.candidates(signatures, eligible))

        overlaps = _count_pair_overlaps(shingle_sets, left, right)
        is_similar = (
            overlaps / (sizes[left] + sizes[right] - overlaps) >= forest.threshold
        )
        left, right = left[is_similar], right[is_similar]
        link_counts = np.zeros(len(shingle_sets), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        result = {
            "node": nodes,
            "leader": _local_connected_components(nodes, left, right),
            "links": link_counts,
        }
        return pa.table(
            {name: values[link_counts > 0] for name, values in result.items()}
        )

    return tiles.groupBy("low", "high").applyInArrow(
        verify_tile, "node LONG, leader LONG, links LONG"
    )


def _count_pair_overlaps(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's exact intersection size, using matrix products if there are many pairs."""
    if len(left) <= _FEW_PAIRS_PER_SET * len(shingle_sets):
        return np.array(
            [
                count_in_sorted(shingle_sets[i], shingle_sets[j])
                for i, j in zip(left, right)
            ],
            np.int64,
        )
    rows, columns = distinct(left), distinct(right)
    set_indices = np.repeat(
        np.arange(len(shingle_sets), dtype=np.int32),
        [len(shingle_set) for shingle_set in shingle_sets],
    )
    hashes = np.concatenate(shingle_sets)
    order = np.argsort(hashes)
    hashes = hashes[order]
    equals_previous = np.concatenate(([False], hashes[1:] == hashes[:-1], [False]))
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_indices = set_indices[order[is_shared]]
    shingle_ids = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    overlaps = np.zeros((len(rows), len(columns)))
    boundaries = np.flatnonzero(np.diff(shingle_ids // _MATRIX_COLUMNS)) + 1
    for chunk_rows, chunk_columns in zip(
        np.split(set_indices, boundaries),
        np.split(shingle_ids % _MATRIX_COLUMNS, boundaries),
    ):
        incidence = np.zeros(
            (len(shingle_sets), chunk_columns.max(initial=0) + 1), np.float32
        )
        incidence[chunk_rows, chunk_columns] = 1
        overlaps += incidence[rows] @ incidence[columns].T
    return overlaps[
        np.searchsorted(rows, left), np.searchsorted(columns, right)
    ].astype(np.int64)


def _local_connected_components(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given edges as indices into ``nodes``."""
    sorted_nodes = np.sort(nodes)
    rank = np.searchsorted(sorted_nodes, nodes)
    parent = np.arange(len(nodes))
    src = rank[left]
    dst = rank[right]
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return sorted_nodes[parent[rank]]

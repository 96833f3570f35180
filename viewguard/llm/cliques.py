"""Detection of near-duplicate cliques without pairwise comparisons.

Let C be any shingle set, the *centroid*. Two sets that are missing a and b of its shingles share at
least ``|C| - a - b`` shingles. A set is *near* the centroid if that bound meets the Jaccard
threshold against a set of the same size that is missing equally many. The bound for two such sets
lies between their individual bounds, so all sets near the centroid are pairwise similar and form a
*clique*. This is exact for any centroid; a well-chosen one yields a larger clique.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from viewguard.llm.tasks import compute_shingle_sets, ship_package
from viewguard.llm.text import count_in_sorted
from viewguard.storage.scratch import materialize


def find_cliques(
    candidates_df: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Return ``node`` and ``clique`` for each row whose ``text`` is near its group's centroid.

    Rows are grouped by ``crowd``. A centroid contains the shingles found in a majority of the
    group's rows flagged as ``voter``; those rows must fit in a single task. Groups with identical
    centroids form one clique.
    """
    ship_package(candidates_df.sparkSession)
    centroids_df = materialize(
        _compute_centroids(candidates_df.filter("voter"), shingle_size), "centres"
    )
    members_df = candidates_df.join(centroids_df, "crowd").filter(
        _is_near_centroid(threshold, shingle_size)
    )
    return members_df.select("node", xxhash64("centre").alias("clique"))


def _compute_centroids(sample_df: DataFrame, shingle_size: int) -> DataFrame:
    def compute_centroid(group: pa.Table) -> pa.Table:
        shingle_sets = compute_shingle_sets(
            group["text"].combine_chunks(), shingle_size
        )
        shingles, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        centroid = pa.array(
            [shingles[2 * doc_freqs > len(shingle_sets)].view(np.int64)],
            pa.list_(pa.int64()),
        )
        return pa.table({"crowd": group["crowd"][:1], "centre": centroid})

    grouped = sample_df.select("crowd", "text").groupBy("crowd")
    return grouped.applyInArrow(compute_centroid, "crowd LONG, centre ARRAY<LONG>")


def _is_near_centroid(threshold: float, shingle_size: int) -> Column:
    def meets_threshold(shingles: np.ndarray, centroid: np.ndarray) -> bool:
        min_overlap = 2 * count_in_sorted(centroid, shingles) - len(centroid)
        return (
            min_overlap > 0
            and min_overlap / (2 * len(shingles) - min_overlap) >= threshold
        )

    def evaluate_batch(texts: pa.Array, centroids: pa.Array) -> pa.Array:
        centroid_arrays = (
            centroid.values.to_numpy().view(np.uint64) for centroid in centroids
        )
        shingle_sets = compute_shingle_sets(texts, shingle_size)
        return pa.array(
            np.fromiter(map(meets_threshold, shingle_sets, centroid_arrays), bool)
        )

    return arrow_udf(evaluate_batch, "BOOLEAN")("text", "centre")

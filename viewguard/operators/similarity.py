"""A Jaccard similarity self-join that never puts a whole set in one row or a huge set in one task.

Identical sets are deduplicated first, so pairs among them are never missed. Other candidate pairs
come from MinHash locality-sensitive hashing (LSH): they must match on a whole band, which is rare
for sets that only share popular elements. Size and bitmap filters (Sandes, Teodoro and Melo, 2020)
reject most false positives within the join. The rest are verified against the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from viewguard.operators.joins import HotKeys, lookup_join
from viewguard.operators.partitions import compute_num_partitions
from viewguard.session import get_shuffle_partitions
from viewguard.storage.scratch import materialize

SIGNATURE_COLUMNS = tuple(f"signature_{word}" for word in range(4))
MAX_BANDS = 48
MAX_BAND_WIDTH = 12
MEMBERS_PER_TASK = 500_000


def find_similar_sets(
    memberships: DataFrame, min_size: int, threshold: Fraction, recall: float = 0.9999
) -> DataFrame:
    """Find pairs of sets with size >= ``min_size`` and Jaccard similarity >= ``threshold``.

    ``memberships`` has the non-null columns ``owner`` and ``element``; duplicates are ignored. The
    result has ``owner_a`` < ``owner_b``, their exact intersection size ``shared`` and their exact
    ``similarity``. A pair at the threshold is found with probability ``recall``, and more similar
    pairs with higher probability.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    members = _aggregate_per_owner(
        memberships.select("owner", "element"), lambda df: df.distinct()
    )
    members = materialize(members, "set-members")
    sets = materialize(_summarise_sets(members, min_size), "sets")
    distinct_sets = sets.filter(col("owner") == col("family")).drop("family")

    members = materialize(
        lookup_join(members, distinct_sets, "owner", "left_semi"), "set-members"
    )
    banded = _filter_shared_keys(compute_band_keys(members, threshold, recall)).join(
        distinct_sets, "owner"
    )
    candidates = materialize(
        _generate_candidate_pairs(materialize(banded, "bands"), threshold), "candidates"
    )
    matches = _count_intersection_and_union(candidates, members).filter(
        col("shared") * threshold.denominator >= col("either") * threshold.numerator
    )
    self_matches = distinct_sets.select("owner", "owner", "size", "size").toDF(
        *matches.columns
    )
    return _expand_to_owner_pairs(
        materialize(matches.union(self_matches), "set-matches"), sets
    )


def _aggregate_per_owner(
    members: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by ``owner`` and apply ``agg_fn``, whose grouping keys must include ``owner``.

    A set spread across tasks would shuffle a partial aggregate for nearly every element. Only sets
    too large for one task skip the repartition; they produce few partial aggregates.
    """
    num_partitions = compute_num_partitions(
        members.sparkSession, members.count(), MEMBERS_PER_TASK
    )
    is_hot = HotKeys(members, "owner").is_hot
    if is_hot is None:
        return agg_fn(members.repartition(num_partitions, "owner"))
    repartitioned = members.filter(~is_hot).repartition(num_partitions, "owner")
    return agg_fn(repartitioned).union(agg_fn(members.filter(is_hot)))


def _summarise_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Compute the size, bitmap signature and ``family`` of each set with size >= ``min_size``.

    ``family`` is the smallest owner among identical sets and serves as their representative.
    """
    bit_index = f"pmod(hash(element), {64 * len(SIGNATURE_COLUMNS)})"
    signature = [
        expr(
            f"bit_or(IF({bit_index} div 64 = {word}, shiftleft(1L, {bit_index} % 64), 0L))"
        ).alias(name)
        for word, name in enumerate(SIGNATURE_COLUMNS)
    ]
    digests = [bit_xor(xxhash64(lit(seed), "element")) for seed in range(2)]
    sets = materialize(
        members.groupBy("owner")
        .agg(count("*").alias("size"), array(*digests).alias("digest"), *signature)
        .filter(col("size") >= min_size),
        "set-summaries",
    )
    representatives = sets.groupBy("size", "digest").agg(F.min("owner").alias("family"))
    return lookup_join(sets, representatives, ["size", "digest"]).drop("digest")


def compute_band_keys(
    members: DataFrame, threshold: Fraction, recall: float
) -> DataFrame:
    """Compute one LSH ``key`` per ``owner`` and band.

    Uses the widest bands that achieve ``recall`` within ``MAX_BANDS``, falling back to width 1.
    """

    def compute_num_bands(width: int) -> int:
        collision_prob = float(threshold) ** width
        return (
            math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    widths = range(MAX_BAND_WIDTH, 1, -1)
    width = next(
        (width for width in widths if compute_num_bands(width) <= MAX_BANDS), 1
    )
    minhashes = [
        F.min(xxhash64(col("band") * width + offset, "hash")) for offset in range(width)
    ]

    def hash_bands(df: DataFrame) -> DataFrame:
        return (
            df.select("owner", xxhash64("element").alias("hash"))
            .withColumn(
                "band", explode(sequence(lit(1), lit(compute_num_bands(width))))
            )
            .groupBy("owner", "band")
            .agg(xxhash64(*minhashes).alias("key"))
            .drop("band")
        )

    return _aggregate_per_owner(members, hash_bands)


def _filter_shared_keys(band_keys: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once. Most keys are unique and yield no pairs."""
    key_count = count("*").over(Window.partitionBy("key"))
    return (
        band_keys.withColumn("holders", key_count).filter("holders > 1").drop("holders")
    )


def _generate_candidate_pairs(banded: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs that share a band key and pass the size and bitmap filters."""
    summary_cols = ("owner", "size", *SIGNATURE_COLUMNS)
    left, right = (
        banded.select(
            "key", *(col(name).alias(f"{name}_{side}") for name in summary_cols)
        )
        for side in "ab"
    )
    num = threshold.numerator
    den = threshold.denominator
    # The Hamming distance between signatures is a lower bound on the symmetric difference size.
    hamming_distance = " + ".join(
        f"bit_count({word}_a ^ {word}_b)" for word in SIGNATURE_COLUMNS
    )
    return (
        lookup_join(left, right, "key")
        .filter(f"least(size_a, size_b) * {den} >= greatest(size_a, size_b) * {num}")
        .filter(
            f"({hamming_distance}) * {den + num} <= (size_a + size_b) * {den - num}"
        )
        .filter("owner_a < owner_b")
        .select("owner_a", "owner_b", (col("size_a") + col("size_b")).alias("sizes"))
        .distinct()
    )


def _count_intersection_and_union(
    candidates: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute each candidate pair's intersection size (``shared``) and union size (``either``)."""
    right_owners = candidates.select("owner_b").distinct()
    right_members = lookup_join(
        members.toDF("owner_b", "element"), right_owners, "owner_b", "left_semi"
    )
    return (
        lookup_join(members.toDF("owner_a", "element"), candidates, "owner_a")
        .join(right_members, ["owner_b", "element"], "left_semi")
        .groupBy("owner_a", "owner_b")
        .agg(count("*").alias("shared"), (F.max("sizes") - count("*")).alias("either"))
    )


def _expand_to_owner_pairs(matches: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand matches between deduplicated sets into all pairs of their owners."""
    owners = sets.select("family", "owner")
    family_matches = matches.withColumnsRenamed(
        {"owner_a": "family_a", "owner_b": "family_b"}
    )
    left_expanded = lookup_join(
        owners.toDF("family_a", "a"), family_matches, "family_a"
    ).repartition(get_shuffle_partitions(matches.sparkSession), "a")
    return (
        lookup_join(left_expanded, owners.toDF("family_b", "b"), "family_b")
        .filter("family_a != family_b OR a < b")
        .select(
            least("a", "b").alias("owner_a"),
            greatest("a", "b").alias("owner_b"),
            "shared",
            (col("shared") / col("either")).alias("similarity"),
        )
    )

"""Skew-aware lookup joins that stay balanced even if one key accounts for most of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from viewguard.operators.partitions import (
    broadcast_threshold,
    fits_broadcast,
    with_salt,
)
from viewguard.session import get_shuffle_partitions
from viewguard.storage.scratch import materialize

# Salt buckets are hash-partitioned, so an even load requires several buckets per partition.
SALT_BUCKETS_PER_PARTITION = 4
MIN_SALT_BUCKETS = 256


class HotKeys:
    """Lazily detects join keys that would overload a shuffle partition.

    A key is hot if its row count exceeds a quarter of the average partition's, so there are
    fewer than four hot keys per partition. Only 64-bit key hashes are counted and stored.
    """

    def __init__(self, df: DataFrame, keys: str | Sequence[str]) -> None:
        self.keys = [keys] if isinstance(keys, str) else list(keys)
        self._rows = df
        self._hash = f"xxhash64({', '.join(f'`{key}`' for key in self.keys)})"

    @cached_property
    def harmless(self) -> bool:
        """Whether the input is small enough for a single task, so that skew can be ignored."""
        return fits_broadcast(self._rows)

    @cached_property
    def is_hot(self) -> Column | None:
        """A predicate matching rows with a hot key, or None if there are no hot keys."""
        num_partitions = get_shuffle_partitions(self._rows.sparkSession)
        key_counts = self._rows.groupBy(expr(self._hash).alias("key")).count()
        hot_keys = key_counts.filter(
            col("count") * (4 * num_partitions)
            > key_counts.agg(F.sum("count")).scalar()
        )
        hash_literals = ", ".join(f"{key}L" for key, _ in hot_keys.collect())
        return expr(f"{self._hash} IN ({hash_literals})") if hash_literals else None


class PrecountedHotKeys(HotKeys):
    """Detects hot keys from precomputed row counts, without scanning the input.

    ``key_counts`` has one row per key, with its row count in the column named by ``size``.
    """

    def __init__(
        self, df: DataFrame, keys: str | Sequence[str], key_counts: DataFrame, size: str
    ) -> None:
        super().__init__(df, keys)
        self._sizes = key_counts.select(
            expr(self._hash).alias("key"), col(size).alias("count")
        )

    @cached_property
    def is_hot(self) -> Column | None:
        num_partitions = get_shuffle_partitions(self._rows.sparkSession)
        threshold = self._sizes.selectExpr(
            f"sum(count) DIV {4 * num_partitions}"
        ).scalar()
        hot_keys = self._sizes.filter(col("count") > threshold)
        hash_literals = ", ".join(f"{key}L" for key, _ in hot_keys.collect())
        return expr(f"{self._hash} IN ({hash_literals})") if hash_literals else None


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | HotKeys,
    how: str = "inner",
    measure: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table that has few rows per key, such as a blocklist.

    Uses a plain join if either side is within the broadcast threshold or no key is hot. Otherwise
    the lookup rows for hot keys, including the null key, are materialized to check their size and
    then broadcast, so those keys' rows in ``df`` are never shuffled. Falls back to salting only if
    that subset is too large to broadcast. Pass :class:`HotKeys` as ``on`` to reuse hot key
    detection across joins. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``; join
    key types must match.

    Spark estimates an aggregate to be about as large as its input. If ``lookup_df`` is likely to
    be much smaller, set ``measure`` to materialize it and get its actual size, which may avoid
    shuffling ``df``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    hot_keys = on if isinstance(on, HotKeys) else HotKeys(df, on)
    broadcast_enabled = broadcast_threshold(df.sparkSession) > 0
    if measure and broadcast_enabled and not hot_keys.harmless:
        lookup_df = (
            lookup_df
            if fits_broadcast(lookup_df)
            else materialize(lookup_df, "lookup-table")
        )
    if hot_keys.harmless or fits_broadcast(lookup_df) or hot_keys.is_hot is None:
        return df.join(lookup_df, hot_keys.keys, how)
    if broadcast_enabled:
        hot_entries = materialize(
            lookup_df.filter(hot_keys.is_hot).hint("rebalance"), "hot-entries"
        )
        if fits_broadcast(hot_entries):
            hot_joined = df.filter(hot_keys.is_hot).join(
                broadcast(hot_entries), hot_keys.keys, how
            )
            return (
                df.filter(~hot_keys.is_hot)
                .join(lookup_df, hot_keys.keys, how)
                .union(hot_joined)
            )
    return _salted_join(df, lookup_df, hot_keys, how)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys, how: str
) -> DataFrame:
    """Join with hot keys salted, replicating only their lookup rows to every salt bucket."""
    num_buckets = max(
        MIN_SALT_BUCKETS,
        SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
    )
    salt = when(hot_keys.is_hot, pmod("_lane", lit(num_buckets))).otherwise(0)
    max_salt = when(hot_keys.is_hot, num_buckets - 1).otherwise(0)
    salted = with_salt(df, "_lane").withColumn("_lane", salt)
    replicated = lookup_df.withColumn("_lane", explode(sequence(lit(0), max_salt)))
    return salted.join(replicated, [*hot_keys.keys, "_lane"], how).drop("_lane")

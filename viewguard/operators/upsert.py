"""Deduplication and upserts by key, with last-write-wins semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_columns), struct(*order_by))
    return df.groupBy(*keys).agg(latest_row.alias("last")).select(*keys, "last.*")


def upsert(current: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert whole rows into ``current``. Columns missing from ``changes`` are null in those rows."""
    unchanged = current.join(changes.select(key), key, "left_anti")
    return unchanged.unionByName(changes, allowMissingColumns=True)

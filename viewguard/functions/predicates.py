"""Filter expressions that support predicate pushdown."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def present(*columns: str) -> Column:
    """Check that all columns are non-null. ``dropna`` is equivalent but is not pushed down."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))

"""Aggregate functions for pre-aggregated rows that each represent multiple events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def sum_if(condition: Column, weight_col: str) -> Column:
    """Sum ``weight_col`` over rows matching ``condition``; return 0 for a group with no matches."""
    return F.sum(when(condition, col(weight_col)).otherwise(0))

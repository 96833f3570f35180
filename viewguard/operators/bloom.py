"""A Bloom filter stored as a DataFrame, so that both building and probing are distributed.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits of a key lie in one
64-bit word, so a probe is a single equi-join. With the settings below it uses about 1.8 bytes per
key and has a false positive rate of about 0.6%.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BITS_PER_KEY = 14
BITS_SET_PER_KEY = 6
WORDS_PER_PAGE = 16

FILTER_SCHEMA = "page INT, words ARRAY<BIGINT>"


def build_bloom_filter(keys_df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on ``key``, with one row per page, numbered consecutively from 0."""
    num_pages = max(
        1, math.ceil(keys_df.count() * BITS_PER_KEY / (64 * WORDS_PER_PAGE))
    )
    all_pages = keys_df.sparkSession.range(num_pages).select(
        col("id").cast("int").alias("page")
    )
    words = [
        expr(f"bit_or(IF(word = {word}, mask, 0L))") for word in range(WORDS_PER_PAGE)
    ]
    return (
        keys_df.withColumns(_position(key, num_pages))
        .select("page", "word", "mask")
        .unionByName(all_pages, allowMissingColumns=True)
        .groupBy("page")
        .agg(array(*words).alias("words"))
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` that is false if the key is definitely not in the filter.

    Aggregate by key before probing to avoid skew: distinct keys are spread evenly across pages.
    """
    stored_bits = col("words")[col("word")].bitwiseAND(col("mask"))
    return (
        df.withColumns(_position(key, bloom_filter.count()))
        .join(bloom_filter, "page")
        .select(*df.columns, (stored_bits == col("mask")).alias(output_col))
    )


def _position(key: str, num_pages: int) -> dict[str, Column]:
    """Return a key's page, word and bit mask, each derived from a separately seeded hash."""
    page_hash, word_hash, mask_hash = (xxhash64(lit(seed), key) for seed in range(3))
    # Each 6-bit slice of the hash selects one of the word's 64 bits.
    bits = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(mask_hash, 6 * index).bitwiseAND(63).cast("int"),
        )
        for index in range(BITS_SET_PER_KEY)
    )
    return {
        "page": pmod(page_hash, lit(num_pages)).cast("int"),
        "word": pmod(word_hash, lit(WORDS_PER_PAGE)).cast("int"),
        "mask": reduce(lambda left, right: left.bitwiseOR(right), bits),
    }

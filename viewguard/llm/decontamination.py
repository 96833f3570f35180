"""Finding benchmark items inside documents by size-partitioned MinHash containment search.

Items and windows of documents that share a MinHash are candidates, and every candidate is verified
on the full shingle sets. A benchmark whose index is small enough is broadcast, and the documents
are read once and never shuffled. A larger one stays distributed: only a bitmap of its MinHashes is
broadcast, those of the documents that pass it are joined to the items, and a second read of the
documents verifies the candidates. Both plans give the same rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from viewguard.llm.containment import (
    SLOT_SHIFT,
    ContainmentIndex,
    LSHEnsemble,
    SamplePrefilter,
    count_overlaps,
)
from viewguard.llm.frames import row_key, anti_join_keys
from viewguard.llm.tasks import map_texts, compute_shingle_sets
from viewguard.llm.text import SHINGLE_WORDS, distinct, shingle_sets, shingles
from viewguard.storage.scratch import materialize

MIN_CONTAINMENT = 0.8
TARGET_RECALL = 0.999999
MAX_INDEX_BYTES = 32 * 2**20

# Approximate index size: bytes per item for its signature and its share of the prefilter, plus
# bytes per character for its shingles.
_BYTES_PER_ITEM = 1500
_PREFILTER_BYTES_PER_ITEM = 700
_BYTES_PER_CHARACTER = 2

_SIGNATURE_SCHEMA = "window INT, samples ARRAY<LONG>, shingles ARRAY<LONG>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    target_recall: float = TARGET_RECALL,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) and item (``item_id``, ``text``) it contains.

    ``containment`` is ``shared_shingles / item_shingles`` and is at least ``min_containment``.
    Each qualifying pair is found with probability at least ``target_recall``. Regardless of
    benchmark size, the broadcast is capped at roughly ``max_index_bytes`` and the documents are
    scanned at most twice.

    Texts that are null, empty or have no words never match; all others are searched in full. An
    item shorter than one shingle only matches a document consisting of exactly those words. IDs,
    including nulls, pass through unchanged. Duplicate documents produce duplicate rows, while
    duplicate items are deduplicated. Other columns are ignored. If either input is empty, the
    result is empty.
    """
    ensemble = LSHEnsemble(min_containment, target_recall)
    docs = docs.select("doc_id", "text")
    items = benchmark.select("item_id", "text").filter(col("text").isNotNull())
    estimated_bytes = F.sum(
        _BYTES_PER_ITEM + _BYTES_PER_CHARACTER * length("text").cast("long")
    )
    num_shards = math.ceil(
        (items.agg(estimated_bytes).first()[0] or 1) / max_index_bytes
    )
    if num_shards == 1:
        matches = _search_broadcast_index(
            docs, items.distinct(), ensemble, shingle_words
        )
    else:
        signatures = _compute_signatures(items.distinct(), ensemble, shingle_words)
        pairs = _find_candidate_pairs(
            docs, signatures, ensemble, shingle_words, max_index_bytes
        )
        matches = _verify_candidates(
            docs, pairs.join(signatures, "item"), num_shards, shingle_words
        )
    containment = col("shared_shingles") / col("item_shingles")
    return matches.withColumn("containment", containment).filter(
        containment >= min_containment
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Drop rows whose own text is flagged by :func:`find_contamination`, keeping all columns."""
    key = row_key("doc_id", "text")
    keyed_docs = docs.select(key.alias("doc_id"), "text")
    matches = find_contamination(
        keyed_docs, benchmark, min_containment, max_index_bytes=max_index_bytes
    )
    return anti_join_keys(docs, key, matches.select("doc_id"))


def _search_broadcast_index(
    docs: DataFrame, items: DataFrame, ensemble: LSHEnsemble, shingle_words: int
) -> DataFrame:
    """Probe a broadcast index and verify candidates map-side while scanning the documents."""
    table = items.toArrow()
    item_sets = compute_shingle_sets(table["text"].combine_chunks(), shingle_words)
    ids = [
        item_id
        for item_id, item_set in zip(table["item_id"].to_pylist(), item_sets)
        if len(item_set)
    ]
    nonempty_sets = [item_set for item_set in item_sets if len(item_set)]
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (
            ids,
            ContainmentIndex(
                nonempty_sets, ensemble, _PREFILTER_BYTES_PER_ITEM * len(nonempty_sets)
            ),
        )
    )

    def search_batch(texts: list[str]) -> list[list[tuple]]:
        item_ids, index = broadcast_index.value
        batch_hits = index.search(*shingles(texts, shingle_words))
        return [
            [(item_ids[item_idx], *counts) for item_idx, *counts in hits]
            for hits in batch_hits
        ]

    id_type = items.schema["item_id"].dataType.simpleString()
    match_type = (
        f"ARRAY<STRUCT<item_id: {id_type}, shared_shingles: INT, item_shingles: INT>>"
    )
    matches = docs.select("doc_id", inline(map_texts("text", search_batch, match_type)))
    materialized = materialize(matches, "contamination")
    broadcast_index.destroy()
    return materialized


def _compute_signatures(
    items: DataFrame, ensemble: LSHEnsemble, shingle_words: int
) -> DataFrame:
    """Compute the signature, shingles and surrogate key ``item`` for each item that has words."""

    def build_signature_row(item_set: np.ndarray) -> tuple:
        window, samples = ensemble.sign(item_set)
        return window, samples.view(np.int64), item_set.view(np.int64)

    def sign_batch(texts: list[str]) -> list[list[tuple]]:
        return [
            [build_signature_row(s)] if len(s) else []
            for s in shingle_sets(texts, shingle_words)
        ]

    signatures = items.select(
        "item_id",
        inline(map_texts("text", sign_batch, f"ARRAY<STRUCT<{_SIGNATURE_SCHEMA}>>")),
    )
    return materialize(
        signatures.withColumn("item", monotonically_increasing_id()), "signed-items"
    )


def _screen(signatures: DataFrame, max_bytes: int) -> SamplePrefilter:
    """Build the prefilter, aggregating bits on the executors so only bitmap words are collected."""
    windows, num_samples = signatures.agg(
        collect_set("window"), F.sum(size("samples"))
    ).first()
    num_slots = SamplePrefilter.slots_for(num_samples or 0, max_bytes)
    nonzero_words = (
        signatures.select(explode("samples").alias("sample"))
        .select(
            (shiftrightunsigned("sample", SLOT_SHIFT) % num_slots)
            .cast("int")
            .alias("slot")
        )
        .groupBy(shiftright("slot", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, slot % 64))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_slots // 64, "<i8")
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return SamplePrefilter(sorted(windows), bitmap.view(np.uint8))


def _find_candidate_pairs(
    docs: DataFrame,
    signatures: DataFrame,
    ensemble: LSHEnsemble,
    shingle_words: int,
    max_bytes: int,
) -> DataFrame:
    """Return the distinct (``document``, ``item``) key pairs that share a MinHash sample."""
    broadcast_prefilter = docs.sparkSession.sparkContext.broadcast(
        _screen(signatures, max_bytes)
    )

    def probe_batch(texts: list[str]) -> list[np.ndarray]:
        samples_per_doc = ensemble.probe(
            *shingles(texts, shingle_words), broadcast_prefilter.value
        )
        return [distinct(samples).view(np.int64) for samples in samples_per_doc]

    doc_samples = docs.select(
        row_key("doc_id", "text").alias("document"),
        explode(map_texts("text", probe_batch, "ARRAY<LONG>")).alias("sample"),
    )
    doc_samples = materialize(doc_samples, "screened-samples")
    broadcast_prefilter.destroy()
    item_samples = signatures.select("item", explode("samples").alias("sample"))
    return (
        doc_samples.join(item_samples, "sample").select("document", "item").distinct()
    )


def _verify_candidates(
    docs: DataFrame, pairs: DataFrame, num_shards: int, shingle_words: int
) -> DataFrame:
    """Count shared shingles per pair, comparing each document to one shard of its items at a time."""
    items = collect_list(struct("item_id", "shingles")).alias("items")
    grouped = pairs.groupBy("document", pmod(xxhash64("item"), lit(num_shards))).agg(
        items
    )
    candidates = materialize(grouped.select("document", "items"), "candidate-items")
    candidate_docs = docs.join(candidates, row_key("doc_id", "text") == col("document"))
    overlaps = arrays_zip(
        col("items.item_id").alias("item_id"),
        _count_shared_shingles("text", "items.shingles", shingle_words).alias(
            "shared_shingles"
        ),
        transform("items.shingles", lambda item_set: size(item_set)).alias(
            "item_shingles"
        ),
    )
    return candidate_docs.select("doc_id", inline(overlaps))


def _count_shared_shingles(
    text_col: str, item_sets_col: str, shingle_words: int
) -> Column:
    """For each set in a row's ``item_sets_col``, count the shingles that occur in ``text_col``."""

    def count_batch(texts: pa.Array, item_lists: pa.Array) -> pa.Array:
        counts = [
            count_overlaps(
                item_sets.values.flatten().to_numpy().view(np.uint64),
                item_sets.values.value_lengths().to_numpy(),
                doc_shingles,
            )
            for doc_shingles, item_sets in zip(
                compute_shingle_sets(texts, shingle_words), item_lists
            )
        ]
        return pa.array(counts, pa.list_(pa.int32()))

    return arrow_udf(count_batch, "ARRAY<INT>")(text_col, item_sets_col)

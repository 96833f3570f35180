"""Test containment search against a brute-force comparison of all document-item pairs."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    TEXT_SCHEMA,
    generate_words,
    prose,
    shingle_set,
    add_conflicting_columns,
)
from tests.support import row_multiset, frame
from viewguard.llm.containment import ContainmentIndex, LSHEnsemble
from viewguard.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
BOTH_PLANS = pytest.mark.parametrize(
    "index_bytes", [2**25, 1000], ids=["broadcast", "joined"]
)


def brute_force_contamination(docs, items, threshold):
    item_shingles = [(item_id, shingle_set(text)) for item_id, text in set(items)]
    return Counter(
        (doc_id, item_id, len(item & doc), len(item), len(item & doc) / len(item))
        for doc_id, text in docs
        for doc in [shingle_set(text)]
        for item_id, item in item_shingles
        if item and len(item & doc) / len(item) >= threshold
    )


@pytest.mark.parametrize(
    ("threshold", "index_bytes"), [(0.8, 2**25), (0.5, 15_000), (0.8, 8)]
)
def test_matches_brute_force_for_full_truncated_and_split_items(
    spark, threshold, index_bytes
):
    item_words = [
        generate_words(size, size) for size in (3, 5, 6, 9, 14, 20, 21, 60, 700)
    ]
    items = [(n, " ".join(words)) for n, words in enumerate(item_words)]
    items += [items[4], (None, items[5][1]), (90, None), (91, ""), (92, "?")]
    texts = [
        None,
        "",
        items[0][1],
        prose("clean"),
        f"{prose('long', 4000)} {items[4][1]}",
    ]
    for n, words in enumerate(item_words):
        half = len(words) // 2
        texts += [
            f"{prose(n)} {', '.join(words).upper()} {prose(-n)}",
            f"{prose(n)} {' '.join(words[:-2])}",
            f"{' '.join(words[half:])} {prose(n, 20)} {' '.join(words[:half])}",
            f"{prose(n)} {' '.join(words[:half])}",
        ]
    docs = [*enumerate(texts), (None, items[7][1]), (None, items[7][1])]
    matches_df = find_contamination(
        add_conflicting_columns(
            frame(spark, docs, TEXT_SCHEMA), "item_id", "containment"
        ),
        add_conflicting_columns(frame(spark, items, BENCHMARK_SCHEMA), "doc_id"),
        threshold,
        max_index_bytes=index_bytes,
    )
    assert row_multiset(matches_df) == brute_force_contamination(docs, items, threshold)


@BOTH_PLANS
def test_drops_only_contaminated_rows_when_ids_are_shared(spark, index_bytes):
    item = prose("item", 1)
    clean_rows = [(1, "fine"), (None, "fine"), (2, None), (3, ""), (3, "")]
    docs = add_conflicting_columns(
        frame(spark, [*clean_rows, (1, item), (None, f"see {item}")], TEXT_SCHEMA),
        "_",
        "id",
    )
    clean_df = drop_contaminated(
        docs, frame(spark, [(1, item)], BENCHMARK_SCHEMA), max_index_bytes=index_bytes
    )
    assert row_multiset(clean_df) == Counter(
        (*row, "extra", "extra") for row in clean_rows
    )
    assert drop_contaminated(docs, frame(spark, [], BENCHMARK_SCHEMA)).count() == 7


@BOTH_PLANS
def test_returns_no_matches_for_empty_corpus_or_items_without_tokens(
    spark, index_bytes
):
    for docs, items in [
        ([], [(1, prose(1))]),
        ([(1, prose(1)), (2, "?")], [(1, "?"), (2, "")]),
    ]:
        tables = frame(spark, docs, TEXT_SCHEMA), frame(spark, items, BENCHMARK_SCHEMA)
        assert find_contamination(*tables, max_index_bytes=index_bytes).collect() == []


def test_scans_documents_twice_when_benchmark_far_exceeds_index_limit(spark):
    items = [
        (n, f"which of the following is true of {prose(n, 1)}") for n in range(300)
    ]
    docs = [(n, f"{prose(-n)} {items[n][1]}") for n in range(1, 20)]
    docs.append((20, " ".join(text for _, text in items)))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_df = frame(spark, docs, TEXT_SCHEMA).mapInArrow(
        count_rows, TEXT_SCHEMA
    )
    matches_df = find_contamination(
        instrumented_df, frame(spark, items, BENCHMARK_SCHEMA), max_index_bytes=50_000
    )
    assert row_multiset(matches_df) == brute_force_contamination(docs, items, 0.8)
    assert rows_read.value == 2 * len(docs)


def test_meets_target_recall_for_scattered_items_at_threshold():
    rng = np.random.default_rng(2)
    items = list(rng.integers(0, 2**64, (400, 35), np.uint64))
    fillers = rng.integers(0, 2**64, (400, 972), np.uint64)
    doc_hashes = [
        rng.permutation(np.append(item[:28], filler))
        for item, filler in zip(items, fillers)
    ]
    index = ContainmentIndex(items, LSHEnsemble(0.8, target_recall=0.7), 2**16)
    results = index.search(np.concatenate(doc_hashes), np.arange(401) * 1000)
    assert all(matches in ([], [(i, 28, 35)]) for i, matches in enumerate(results))
    assert 0.7 <= np.mean([len(matches) for matches in results]) < 1

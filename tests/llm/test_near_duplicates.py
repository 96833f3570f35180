"""Test the LSH Forest similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    TEXT_SCHEMA,
    generate_words,
    prose,
    shingle_set,
    add_conflicting_columns,
)
from tests.support import row_multiset, frame, collect_rows
from viewguard.llm import near_duplicates
from viewguard.llm.forest import DEPTH, LSHForest
from viewguard.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from viewguard.llm.tiles import verify_tiles


def brute_force_clusters(docs, threshold=0.8):
    shingles = {doc_id: shingle_set(text) or {text or ""} for doc_id, text in docs}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    degrees = dict.fromkeys(shingles, 0)
    for (a, x), (b, y) in combinations(shingles.items(), 2):
        if len(x & y) / len(x | y) >= threshold:
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return sorted(
        (doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingles
    )


def make_near_duplicate_corpus():
    """Build edited copies above and below the threshold, a transitive chain, and edge cases."""
    rng, texts = random.Random(1), []
    for group, size in enumerate([1, 2, 2, 3, 8, 120]):
        for _ in range(size):
            words = generate_words(group, 150)
            for position in rng.sample(range(150), rng.randrange(4)):
                words[position] = f"edit{rng.randrange(3)}"
            texts.append(" ".join(words))
    texts += [
        " ".join(generate_words("drift", 300)[start:][:100])
        for start in range(0, 60, 6)
    ]
    texts += [" ".join(generate_words("edge", size)) for size in (44, 54, 55)]
    texts += [f"{prose('shared passage')}\n{prose(seed)}" for seed in range(10)]
    texts += [
        None,
        "",
        "?!",
        "?!",
        "...",
        "Two words",
        "two, WORDS",
        "three more words",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize("block_size", [30, 1024])
def test_clusters_and_link_counts_match_brute_force(spark, block_size):
    docs = make_near_duplicate_corpus()
    docs_df = add_conflicting_columns(
        frame(spark, docs + docs[:9], TEXT_SCHEMA), "version", "node", "links"
    )
    assert sorted(
        collect_rows(cluster_near_duplicates(docs_df, block_size=block_size))
    ) == brute_force_clusters(docs)


@pytest.fixture
def shipped(monkeypatch):
    """Record the number of texts sent to each verification pass."""
    counts = []

    def verify_tiles_spy(tiles, *args):
        counts.append(tiles.count())
        return verify_tiles(tiles, *args)

    monkeypatch.setattr(near_duplicates, "verify_tiles", verify_tiles_spy)
    return counts


def test_large_cluster_link_counts_are_exact_without_pairwise_block_comparison(
    spark, shipped
):
    def edited_copies(seed, count, num_edits, length=150):
        rng = random.Random(count)
        for copy in range(count):
            words = generate_words(seed, length)
            for position in rng.sample(range(length), num_edits):
                words[position] = f"edit{copy}"
            yield " ".join(words)

    with_outliers = [
        *edited_copies("a", 150, 1),
        *edited_copies("a", 6, 3),
        *edited_copies("a", 7, 1, length=175),
    ]
    texts = [
        *edited_copies("b", 600, 1),
        *with_outliers,
        *with_outliers[:9],
        *edited_copies("c", 20, 1),
        None,
    ]
    docs = list(enumerate(texts))
    clusters_df = cluster_near_duplicates(
        frame(spark, docs + docs[:5], TEXT_SCHEMA), block_size=12
    )
    assert sorted(collect_rows(clusters_df)) == brute_force_clusters(docs)
    assert sum(shipped) < len(docs)


def test_large_cluster_with_pairs_above_and_below_threshold_matches_brute_force(spark):
    docs = make_near_duplicate_corpus()
    clusters_df = cluster_near_duplicates(frame(spark, docs, TEXT_SCHEMA), block_size=6)
    assert sorted(collect_rows(clusters_df)) == brute_force_clusters(docs)


def test_large_cluster_deduplication_is_exact_without_pairwise_block_comparison(
    spark, shipped
):
    large_cluster = [
        (1000 + n, f"{' '.join(generate_words(5, 150))} {n}") for n in range(600)
    ]
    docs = make_near_duplicate_corpus() + large_cluster
    deduped_df = drop_near_duplicates(frame(spark, docs, TEXT_SCHEMA), block_size=12)
    assert row_multiset(deduped_df.select("doc_id")) == {
        (min_id,): 1 for _, min_id, _ in brute_force_clusters(docs)
    }
    assert len(shipped) == 2 and sum(shipped) < 10 * len(docs)


def test_keeps_one_row_per_cluster_and_compares_full_texts(spark):
    prefix, suffix, other_suffix = (
        " ".join(generate_words(seed, 60_000)) for seed in "abc"
    )
    docs = [
        (1, f"{prefix} {suffix}"),
        (2, f"{prefix} {other_suffix}"),
        (3, f"x {prefix} {suffix}"),
    ]
    docs += [
        (4, "twice"),
        (4, "twice"),
        (None, "twice"),
        (5, "a draft"),
        (5, "another draft"),
    ]
    deduped_df = drop_near_duplicates(
        add_conflicting_columns(
            frame(spark, docs, TEXT_SCHEMA), "row", "version", "place"
        )
    )
    assert deduped_df.columns == ["doc_id", "text", "row", "version", "place"]
    assert row_multiset(deduped_df.select("doc_id", "row")) == {
        (n, "extra"): 1 for n in (1, 2, 4, 5, None)
    }


def test_prefix_shortening_stops_at_target_recall():
    for threshold, target in [(0.9, 0.99), (0.8, 0.9999), (0.5, 0.99)]:
        forest = LSHForest(threshold, target)
        assert forest.ascent[0] == (0, DEPTH)
        final_depths, previous_depths = (
            list(dict(forest.ascent[:end]).values()) for end in (None, -1)
        )
        assert forest.recall(previous_depths) < target <= forest.recall(final_depths)
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(0.1, 0.9999, trees=4)


def test_pairs_at_threshold_are_found_at_target_recall():
    forest = LSHForest(target_recall=0.9)
    rng = np.random.default_rng(4)
    hash_sets = [rng.integers(0, 2**64, 100, np.uint64) for _ in range(300)]
    signatures = np.array(
        [forest.signature(subset) for s in hash_sets for subset in (s[:90], s[10:])]
    )
    candidates = forest.candidates(signatures, np.triu(np.ones((600, 600), bool), 1))
    true_pair_hits = candidates.diagonal(1)[::2]
    assert 0.85 < true_pair_hits.mean() < 0.96
    assert candidates.sum() == true_pair_hits.sum()

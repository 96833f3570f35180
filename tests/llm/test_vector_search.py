"""Test that pruned top-k vector search exactly matches brute-force search."""

import math
from itertools import zip_longest

import numpy as np
import pytest

from tests.llm.support import run_corpus_sql, add_conflicting_columns, write_corpus
from tests.support import make_arrow_table, row_multiset, frame, collect_rows
from viewguard.llm import queries, sql, vector_search
from viewguard.llm.vector_search import (
    INNER_PRODUCT,
    SQUARED_DISTANCE,
    compute_segment_statistics,
    search_top_k,
)

VECTOR_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_knn(query_vectors, corpus_vectors, k, metric):
    sign = -1 if metric == INNER_PRODUCT else 1
    for query_id, query in query_vectors:
        costs = [
            (sum(-x * y if sign < 0 else (x - y) ** 2 for x, y in pairs), vec_id)
            for vec_id, vector in corpus_vectors
            for pairs in [zip_longest(query, vector, fillvalue=0)]
            if vec_id != query_id
        ]
        for rank, (cost, vec_id) in enumerate(sorted(costs)[:k], 1):
            yield query_id, rank, vec_id, sign * cost


@pytest.mark.parametrize("metric", [INNER_PRODUCT, SQUARED_DISTANCE])
def test_multi_block_search_handles_ties_duplicates_and_ragged_vectors(spark, metric):
    rng = np.random.default_rng(1)
    corpus_vectors = [
        (n, rng.integers(-2, 3, rng.choice([0, 3, 7, 7])).tolist())
        for n in range(-50, 500)
    ]
    corpus_vectors += corpus_vectors[:40]
    invalid_vectors = [(None, [1]), (900, None), (901, [1, None])]
    query_vectors = corpus_vectors[:550:25]
    top_k_df = search_top_k(
        frame(
            spark, query_vectors + query_vectors[:3] + invalid_vectors, VECTOR_SCHEMA
        ),
        add_conflicting_columns(
            frame(spark, corpus_vectors + invalid_vectors, VECTOR_SCHEMA),
            "q",
            "r",
            "score",
            "rank",
        ),
        k=4,
        metric=metric,
        block_components=140,
    )
    assert sorted(collect_rows(top_k_df)) == sorted(
        brute_force_knn(query_vectors, corpus_vectors, 4, metric)
    )


def test_finer_segments_give_tighter_lower_bounds():
    pair = np.random.default_rng(2).normal(size=(2, 64))
    levels = [
        compute_segment_statistics(pair, length)
        for length in vector_search.SEGMENT_LENGTHS
    ]
    distances = [((a - b) ** 2).sum() for a, b in (*levels, pair)]
    assert distances == sorted(distances)


def test_most_candidates_are_pruned_before_exact_scoring(spark, monkeypatch):
    random_walks = np.random.default_rng(3).integers(-9, 10, (3000, 64)).cumsum(axis=1)
    [block] = vector_search._build_blocks(
        make_arrow_table(list(enumerate(random_walks.tolist())), VECTOR_SCHEMA)
    )
    scored_counts = []
    exact_costs = vector_search._exact_costs

    def exact_costs_spy(query_block, corpus_block, query_indices, *args):
        scored_counts.append(len(query_indices))
        return exact_costs(query_block, corpus_block, query_indices, *args)

    monkeypatch.setattr(vector_search, "_exact_costs", exact_costs_spy)
    _, actual, _ = vector_search._search_block(
        block.part(0, 20), block, 5, INNER_PRODUCT, False
    )
    expected = np.argsort(-random_walks[:20] @ random_walks.T, kind="stable")[:, :5]
    assert actual.tolist() == expected.ravel().tolist()
    assert sum(scored_counts) < 0.05 * 20 * 3000


def test_large_scores_are_exact_and_saturate_on_overflow(spark):
    vectors_df = frame(spark, [(0, [2**61 + 1]), (1, [3]), (2, [2**40])], VECTOR_SCHEMA)
    top_k_df = search_top_k(vectors_df.filter("vec_id = 0"), vectors_df, k=5)
    assert sorted(collect_rows(top_k_df)) == [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 1, 3 * 2**61 + 3),
    ]


def test_edge_case_embeddings_match_sql(spark, tmp_path):
    vectors = [[0.5, -0.001], [math.nan, 1], [math.inf], [None, 1], None, []] + 2 * [
        [0.5, 0.0]
    ]
    data_dir = write_corpus(
        tmp_path, embeddings=[(25 * n, v) for n, v in enumerate(vectors)]
    )
    actual = row_multiset(queries.nearest_vectors(spark, data_dir))
    assert actual == row_multiset(run_corpus_sql(data_dir, sql.NEAREST_VECTORS))
    assert (0, 1, 150, 128 * 128) in actual


def test_sample_embeddings_match_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, sql.NEAREST_VECTORS)
    assert row_multiset(queries.nearest_vectors(spark, sample_dir)) == row_multiset(
        expected
    )

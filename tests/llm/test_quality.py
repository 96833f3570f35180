"""Test the CRF against brute-force enumeration and the quality scorer on held-out labels."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg

from tests.llm.support import (
    TEXT_SCHEMA,
    junk,
    prose,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import row_multiset, frame, collect_rows
from viewguard.llm import queries
from viewguard.llm.crf import LinearChainCRF
from viewguard.llm.quality import drop_low_quality, fit_quality_model, score_quality
from viewguard.llm.tables import load_corpus_table

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def test_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(9, 3))
    is_start = np.isin(np.arange(9), [0, 1, 6])
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    labellings = np.array(list(product([0, 1], repeat=9)))
    transitions = (2 * labellings[:, :-1] + labellings[:, 1:])[:, ~is_start[1:]]
    counts = np.hstack(
        [labellings @ features, (transitions[:, :, None] == np.arange(4)).sum(axis=1)]
    )
    probabilities = np.exp(counts @ np.append(model.weights, model.transitions))
    probabilities /= probabilities.sum()

    assert model.marginals(features, is_start) == pytest.approx(
        probabilities @ labellings
    )
    loss, gradient = model.loss(features, is_start, labellings[77])
    assert loss == pytest.approx(-np.log(probabilities[77]))
    assert gradient == pytest.approx(probabilities @ counts - counts[77])


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on high- and low-quality documents, many with one line of the opposite class."""
    docs = [(None, "no id"), (900, None), (901, "x")]
    labels = [(900, 0), (901, None), (None, 1)]
    for n in range(120):
        make_text, make_noise = (prose, junk) if n % 2 else (junk, prose)
        lines = make_text(n, 16).split("\n")
        lines[n % 16] = make_noise(n, 1) if n % 5 else lines[0]
        docs.append((n, "\n".join(lines)))
        labels.append((n, n % 2))
    docs_df = add_conflicting_columns(
        frame(spark, docs + docs[:9], TEXT_SCHEMA), "quality", "rank"
    )
    return fit_quality_model(
        docs_df, frame(spark, labels * 2, LABEL_SCHEMA), max_lines=1500
    )


def test_score_is_length_weighted_mean_of_line_marginals(spark, model):
    lines = [
        prose(500, 1),
        "",
        prose(501, 1),
        junk(502, 1),
        junk(503, 1),
        prose(504, 1),
    ]
    docs_df = frame(spark, [(1, "\n".join(lines))], TEXT_SCHEMA)
    score, labels = docs_df.select(
        model.score("text"), model.line_labels("text")
    ).first()
    assert {line.line_no: line.good for line in labels} == {
        1: 1,
        3: 1,
        4: 0,
        5: 0,
        6: 1,
    }
    weights = [len(lines[line.line_no - 1]) for line in labels]
    assert score == pytest.approx(
        np.average([line.p_good for line in labels], weights=weights)
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    docs = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (None, prose(600)),
        (5, prose(601)),
        (5, prose(601)),
    ]
    docs += [(6, f"{prose(602, 500)}\n{junk(604, 4000)}")]
    docs_df = add_conflicting_columns(
        frame(spark, docs, TEXT_SCHEMA), "score", "predicted"
    )
    scored_rows = collect_rows(score_quality(docs_df, model))
    assert scored_rows[:3] == [(1, 0.0, 0), (2, 0.0, 0), (3, 0.0, 0)]
    assert [predicted for _, _, predicted in scored_rows[3:]] == [1, 1, 1, 0]
    assert collect_rows(drop_low_quality(docs_df, model)) == [
        (*doc, "extra", "extra") for doc in docs[3:6]
    ]


def test_unmatched_labels_do_not_count_toward_sample_limit(spark):
    # Synthetic documents, half of them deliberately low quality.
    docs_df = frame(
        spark, [(n, prose(n) if n % 2 else junk(n)) for n in range(60)], TEXT_SCHEMA
    )

    def fit_and_score(label_count):
        labels_df = frame(spark, [(n, n % 2) for n in range(label_count)], LABEL_SCHEMA)
        return collect_rows(
            score_quality(
                docs_df, fit_quality_model(docs_df, labels_df, max_documents=40)
            )
        )

    actual = fit_and_score(50_000)
    assert [doc_id for doc_id, _, predicted in actual if predicted] == list(
        range(1, 60, 2)
    )
    assert actual == fit_and_score(60)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [
        n
        for (n,) in spark.range(60)
        .toDF("doc_id")
        .filter(queries.is_held_out())
        .collect()
    ]
    documents = [(n, prose(n), "en", "source", 0) for n in range(60)]
    data_dir = write_corpus(
        tmp_path, documents=documents, labels=[(n, 0, 0) for n in held_out_ids]
    )
    assert row_multiset(queries.quality_scores(spark, data_dir).select("score")) == {
        (0.5,): 60
    }


def test_held_out_accuracy(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    labelled_df = scored_df.join(
        load_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.97 and positive_rate_by_label[0] < 0.15

"""Test domain classification and the fitting of sampling rates to mixture targets."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    TEXT_SCHEMA,
    get_executed_plan,
    prose,
    add_conflicting_columns,
)
from tests.support import row_multiset, frame, collect_rows
from viewguard.llm import queries
from viewguard.llm.mixing import (
    predict_domain_memberships,
    fit_domain_model,
    fit_sampling_rates,
    sample_mixture,
)

MEMBERSHIP_SCHEMA = "tokens BIGINT, posterior ARRAY<DOUBLE>"


def expected_tokens(rates_df):
    rows = collect_rows(rates_df.select("tokens", "posterior", "rate"))
    return sum(tokens * rate * np.array(posterior) for tokens, posterior, rate in rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n, 9, lang), lang) for n, lang in enumerate(["en", "de", "fr"] * 30)
    ]
    rows += [(None, "no id", "en"), (98, None, "en"), (99, "unlabelled", None)]
    train_df = add_conflicting_columns(
        frame(spark, rows, f"{TEXT_SCHEMA}, domain STRING"), "bucket"
    )
    return fit_domain_model(train_df, ["en", "de", "unseen"], max_rows=70)


def test_predicts_domain_posteriors_for_unseen_texts(spark, model):
    texts = [
        prose(500),
        prose(501, 3, "de"),
        prose(502, 3, "fr"),
        None,
        "",
        prose(503, 4000),
    ]
    texts.append(f"{prose(504, 20)}\n{prose(505, 20, 'de')}")
    memberships_df = predict_domain_memberships(
        frame(spark, enumerate(texts), TEXT_SCHEMA), model
    )
    _, tokens, posteriors = zip(*sorted(collect_rows(memberships_df)))
    assert model.domains == ("en", "de", "other")
    assert tokens == (75, 75, 75, 0, 0, 100_000, 1000)
    assert np.array(posteriors[:3]) == pytest.approx(np.eye(3), abs=1e-3)
    assert posteriors[3] == posteriors[4] == pytest.approx(np.exp(model.log_priors))
    assert min(posteriors[6][:2]) > 0.05
    assert "Python" not in get_executed_plan(memberships_df)


def test_soft_memberships_meet_feasible_targets_within_rate_bounds(spark):
    rng = np.random.default_rng(1)
    rows = zip(
        rng.integers(0, 500, 400).tolist(), rng.dirichlet([1.5, 0.6, 0.4], 400).tolist()
    )
    rates_df = fit_sampling_rates(
        frame(spark, rows, MEMBERSHIP_SCHEMA), [3, 4, 3], 50_000, max_rate=1.5
    )
    assert expected_tokens(rates_df) == pytest.approx(
        [15_000, 20_000, 15_000], rel=0.005
    )
    assert tuple(rates_df.agg(F.min("rate"), F.max("rate")).first()) == (0, 1.5)


def test_infeasible_target_is_capped_by_max_rate(spark):
    df = frame(spark, [(900, [1.0, 0.0]), (100, [0.0, 1.0])], MEMBERSHIP_SCHEMA)
    assert expected_tokens(fit_sampling_rates(df, [1, 1], max_rate=2)) == pytest.approx(
        [500, 200], abs=1
    )


@pytest.mark.parametrize("rare", [20_000, 1])
def test_rare_domains_meet_their_targets(spark, rare):
    rows = zip([1_000_000 - 3 * rare, rare, rare, rare], np.eye(4).tolist())
    rates_df = fit_sampling_rates(frame(spark, rows, MEMBERSHIP_SCHEMA), [2, 1, 1, 1])
    assert expected_tokens(rates_df) == pytest.approx(
        [400_000, 200_000, 200_000, 200_000], abs=100
    )


def test_upsamples_rare_domain_to_target_share(spark, model):
    docs = frame(
        spark, [(n, prose(n, 4, "en" if n else "de")) for n in range(50)], TEXT_SCHEMA
    )
    domain_counts = row_multiset(
        sample_mixture(docs, model, {"en": 0.6, "de": 0.4}).select("domain")
    )
    assert domain_counts[("de",)] == pytest.approx(20, abs=1)


def test_warns_when_target_is_missed(spark):
    with pytest.warns(UserWarning, match="40.00% of the budget"):
        fit_sampling_rates(
            frame(spark, [(1000, [1.0, 0.0])], MEMBERSHIP_SCHEMA), [3, 2]
        )


def test_resamples_rows_with_null_or_duplicate_ids(spark, model):
    target_rows = [
        (None, prose(1, 1, "de")),
        (7, prose(2, 1, "de")),
        (7, prose(2, 1, "de")),
    ]
    docs = frame(
        spark, [*target_rows, (7, prose(3, 3)), (None, prose(4, 3))], TEXT_SCHEMA
    )
    mixture_df = sample_mixture(
        add_conflicting_columns(docs, "rate", "copies", "row"),
        model,
        {"de": 1, "unseen": 5},
    )
    assert mixture_df.columns == [
        "doc_id",
        "text",
        "copies",
        "row",
        "domain",
        "rate",
        "copy",
    ]
    actual = row_multiset(mixture_df.select("doc_id", "text", "copy"))
    assert actual == Counter((*row, copy) for row in target_rows for copy in (1, 2, 3))


def test_sample_corpus_mixture_matches_targets(spark, sample_dir):
    rates_df = queries.mixture_rates(spark, sample_dir)
    totals = expected_tokens(rates_df)
    assert totals / totals.sum() == pytest.approx(
        list(queries.MIXTURE_TARGETS.values()), abs=1e-3
    )
    sampled_tokens = rates_df.selectExpr("sum(tokens * copies)").first()[0]
    assert sampled_tokens == pytest.approx(totals.sum(), rel=0.1)

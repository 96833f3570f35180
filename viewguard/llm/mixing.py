"""Resample a corpus to target domain weights using soft domain memberships.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the
domains. Projected gradient descent then fits one sampling rate per document, so that

    sum over documents of rate * tokens * posterior[domain]

meets each domain's token target. Everything runs as DataFrame operations; each descent step
collects one value per domain to the driver.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    exp,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from viewguard.llm.frames import row_key
from viewguard.llm.text import word_list
from viewguard.storage.scratch import materialize

OTHER_DOMAIN = "other"
MAX_TRAINING_ROWS = 20_000
WORD_BUCKETS = 2**15
# Naive Bayes is overconfident on long texts. Scale each document's log-likelihood to at most this
# many words, so that mixed-domain documents keep probability mass in each of their domains.
EVIDENCE_WORDS = 8

_STEPS_PER_CHECKPOINT = 8
# Prevents very rare domains from dominating the fit.
_RIDGE_PENALTY = 1e-5


@dataclass(frozen=True)
class DomainModel:
    """The domains, their log priors, and a table of log probabilities per word bucket."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame


def fit_domain_model(
    labelled_df: DataFrame, domains: Iterable[str], max_rows: int = MAX_TRAINING_ROWS
) -> DomainModel:
    """Train on a hash sample of about ``max_rows`` rows of ``doc_id``, ``text`` and ``domain``.

    Labels outside ``domains`` map to ``other``, and null labels are ignored. The model includes
    only domains with at least one training word; if there are none, it always predicts ``other``.
    """
    names = list(dict.fromkeys([*domains, OTHER_DOMAIN]))
    training_df = labelled_df.dropna(subset="domain")
    sample_fraction = min(1.0, max_rows / max(1, training_df.count()))
    domain = when(col("domain").isin(names), col("domain")).otherwise(OTHER_DOMAIN)
    sample_df = training_df.filter(
        _hash_to_uniform(lit("training"), "doc_id") < sample_fraction
    )
    words_df = _explode_word_buckets(
        sample_df.select(domain.alias("domain"), "text")
    ).dropna(subset="bucket")
    domain_counts = array(*(count_if(col("domain") == name) for name in names))
    counts_df = materialize(
        words_df.groupBy("bucket").agg(domain_counts.alias("seen")), "domain-words"
    )

    totals = counts_df.agg(*(F.sum(col("seen")[i]) for i in range(len(names)))).first()
    nonzero_totals = {i: total for i, total in enumerate(totals) if total} or {
        len(names) - 1: 1
    }
    # Interpolate each domain's word distribution with the pooled one to avoid zero probabilities.
    pooled_prob = reduce(add, (col("seen")[i] for i in nonzero_totals)) / sum(
        nonzero_totals.values()
    )
    log_probs = [
        log(0.99 * col("seen")[i] / total + 0.01 * pooled_prob)
        for i, total in nonzero_totals.items()
    ]
    return DomainModel(
        tuple(names[i] for i in nonzero_totals),
        tuple(
            math.log(total / sum(nonzero_totals.values()))
            for total in nonzero_totals.values()
        ),
        counts_df.select("bucket", array(*log_probs).alias("weights")),
    )


def predict_domain_memberships(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return the ``text`` word count (``tokens``) and domain ``posterior`` for each ``doc_id``.

    Rows with the same id, including null, are aggregated into one document. A null or empty text
    has zero tokens, and its posterior equals the prior.
    """
    domain_indices = range(len(model.domains))
    # Broadcast the weights (at most WORD_BUCKETS rows). Words are pre-aggregated before the shuffle.
    words_df = _explode_word_buckets(docs.select("doc_id", "text"))
    sums_df = (
        words_df.join(broadcast(model.weights), "bucket", "left")
        .groupBy("doc_id")
        .agg(
            count("bucket").alias("tokens"),
            *(F.sum(col("weights")[i]).alias(f"sum_{i}") for i in domain_indices),
        )
    )
    damping = EVIDENCE_WORDS / greatest("tokens", lit(EVIDENCE_WORDS))
    log_scores = [
        coalesce(f"sum_{i}", lit(0.0)) * damping + model.log_priors[i]
        for i in domain_indices
    ]
    scored_df = sums_df.select("doc_id", "tokens", array(*log_scores).alias("logs"))
    odds = transform("logs", lambda log_score: exp(log_score - array_max("logs")))
    total = aggregate("odds", lit(0.0), lambda acc, x: acc + x)
    posterior = transform("odds", lambda value: value / total).alias("posterior")
    return scored_df.withColumn("odds", odds).select("doc_id", "tokens", posterior)


def fit_sampling_rates(
    memberships_df: DataFrame,
    weights: Sequence[float],
    token_budget: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int = 64,
) -> DataFrame:
    """Add a sampling ``rate`` in [0, ``max_rate``] to each row of ``tokens`` and ``posterior``.

    ``weights`` allocate ``token_budget`` (default: the corpus size) across domains. Rates start
    uniform. Each iteration takes a gradient step on the squared error and clips rates to their
    bounds. Errors are whitened by the posteriors' Gram matrix and distances between rates are
    token-weighted, so a unit step size is safe regardless of domain imbalance. When clipping slows
    convergence, larger steps (Barzilai and Borwein, 1988) are accepted unless they raise the loss.

    By default rates have no upper bound, so rare domains are upsampled as needed to meet their
    targets. The fit converges when each domain's error is at most ``tolerance`` times the budget.
    If it stalls or hits ``max_steps`` first, as with infeasible targets, it warns and returns the
    current rates. If there are no tokens or all weights are zero, all rates are one.
    """
    if min(weights) < 0:
        raise ValueError("weights must not be negative")
    df = materialize(memberships_df.drop("rate"), "memberships")
    posteriors = [col("posterior")[i] for i in range(len(weights))]

    def collect_weighted_sums(factors: Iterable[Column]) -> np.ndarray:
        sums = df.agg(*(F.sum(col("tokens") * factor) for factor in factors)).first()
        return np.array([value or 0.0 for value in sums])

    gram = collect_weighted_sums(a * b for a in posteriors for b in posteriors).reshape(
        len(posteriors), -1
    )
    corpus_tokens = gram.sum()
    if not corpus_tokens or not sum(weights):
        return df.withColumn("rate", lit(1.0))
    budget = corpus_tokens if token_budget is None else token_budget
    targets = budget * np.array(weights) / sum(weights)
    whitening = np.linalg.inv(
        gram + _RIDGE_PENALTY * corpus_tokens * np.eye(len(posteriors))
    )

    def squared_norm(errors: np.ndarray) -> float:
        return errors @ whitening @ errors

    initial_rate = min(float(budget / corpus_tokens), float(max_rate))
    rate = lit(initial_rate)
    totals = initial_rate * gram.sum(axis=0)
    step_size = 1.0
    for step in range(1, max_steps + 1):
        if step % _STEPS_PER_CHECKPOINT == 0:
            df, rate = materialize(df.withColumn("rate", rate), "rates"), col("rate")
        domain_updates = (step_size * whitening @ (targets - totals)).tolist()
        rate_update = reduce(
            add, (prob * update for prob, update in zip(posteriors, domain_updates))
        )
        trial_rate = least(greatest(rate + rate_update, lit(0.0)), lit(float(max_rate)))
        *trial_totals, squared_distance = collect_weighted_sums(
            [*(trial_rate * prob for prob in posteriors), (trial_rate - rate) ** 2]
        )
        if step_size > 1 and squared_norm(trial_totals - targets) > squared_norm(
            totals - targets
        ):
            step_size = 1.0
            continue
        rate = trial_rate
        totals_delta = trial_totals - totals
        totals = np.array(trial_totals)
        max_error = np.abs(totals - targets).max()
        if (
            max_error <= tolerance * budget
            or np.abs(totals_delta).max() <= tolerance * max_error
        ):
            break
        step_size = squared_distance / squared_norm(totals_delta)
    if (max_error := np.abs(totals - targets).max()) > tolerance * budget:
        message = f"a domain misses its token target by {max_error / budget:.2%} of the budget"
        warnings.warn(message, stacklevel=2)
    return df.withColumn("rate", rate)


def plan_mixture(
    docs: DataFrame,
    model: DomainModel,
    targets: Mapping[str, float],
    token_budget: float | None = None,
    max_rate: float = math.inf,
    seed: int = 0,
) -> DataFrame:
    """Return ``tokens``, top ``domain``, ``posterior``, ``rate`` and ``copies`` per ``doc_id``.

    ``posterior`` is ordered as ``model.domains``, and ties go to the first domain. Domains without
    a target get no budget; targets for domains missing from the model are redistributed among the
    rest. ``copies`` is the rate after stochastic rounding with a hash of the id, so it is unbiased
    and deterministic. Null ids, duplicates and empty texts are handled as in
    :func:`predict_domain_memberships`. Other columns are ignored; empty input yields empty output.
    """
    weights = [targets.get(domain, 0.0) for domain in model.domains]
    rates_df = fit_sampling_rates(
        predict_domain_memberships(docs, model), weights, token_budget, max_rate
    )
    argmax_position = array_position("posterior", array_max("posterior")).cast("int")
    domain = element_at(lit(list(model.domains)), argmax_position).alias("domain")
    copies = (
        floor(col("rate") + _hash_to_uniform(lit(seed), "doc_id"))
        .cast("int")
        .alias("copies")
    )
    return rates_df.select("doc_id", "tokens", domain, "posterior", "rate", copies)


def sample_mixture(
    docs: DataFrame,
    model: DomainModel,
    targets: Mapping[str, float],
    token_budget: float | None = None,
    max_rate: float = math.inf,
    seed: int = 0,
) -> DataFrame:
    """Resample the corpus, emitting each row as many times as :func:`plan_mixture` specifies.

    Adds ``domain``, ``rate`` and a 1-based ``copy`` index, replacing any columns with those names.
    Rows are keyed by both id and text, so null and duplicate ids are safe.
    """
    key = row_key("doc_id", "text")
    keyed_df = docs.select(key.alias("doc_id"), "text")
    plan_df = plan_mixture(keyed_df, model, targets, token_budget, max_rate, seed)
    payload_df = (
        docs.drop("domain", "rate", "copy")
        .select(key, struct("*"))
        .toDF("doc_id", "row")
    )
    copy_index = explode(sequence(lit(1), "copies")).alias("copy")
    return payload_df.join(plan_df.filter("copies > 0"), "doc_id").select(
        "row.*", "domain", "rate", copy_index
    )


def _explode_word_buckets(df: DataFrame) -> DataFrame:
    """Replace ``text`` with a hash ``bucket`` row per word, or one null bucket if it has none."""
    words_df = df.withColumn("text", explode_outer(word_list(lower("text"))))
    bucket = when(col("text").isNotNull(), pmod(F.hash("text"), lit(WORD_BUCKETS)))
    return words_df.withColumn("bucket", bucket).drop("text")


def _hash_to_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)

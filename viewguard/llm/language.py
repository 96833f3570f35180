"""Language identification that combines document text with source metadata.

    P(language | all)  ~  P(text | language) * P(declared | language) * P(language | host)

The text model is naive Bayes over letter trigrams. The other factors are estimated from the input
corpus by summing the text model's normalised likelihoods (soft votes) per declared language and per
host. Priors are smoothed hierarchically (host -> domain -> domain suffix -> corpus), so a host with
few pages falls back on the statistics of related hosts.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from viewguard.llm import urls
from viewguard.llm.frames import row_key, aggregate_for_skew_join, anti_join_keys
from viewguard.llm.tasks import map_texts, ship_package, iter_text_chunks
from viewguard.llm.text import (
    CharClass,
    to_code_points,
    fold_word_chars,
    classify_chars,
    odd_constants,
)
from viewguard.storage.scratch import materialize

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.65
PRIOR_STRENGTH = 10.0
MAX_LANGUAGES = 256

# Country-code suffixes dominated by one language. Used as priors for suffixes with few pages.
SUFFIXES_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
_TRIGRAM_FACTORS = odd_constants("trigram", 3, "<u4")
# Trigrams overlap, so each letter is counted three times.
_OVERLAP = 3
# Assumed accuracy of a declared language or country-code suffix before observing the corpus.
_INITIAL_DECLARED_ACCURACY = 0.8


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed trigrams per language.

    The last language is ``und``. Its trigram distribution is uniform, so it scores highest for
    gibberish and for scripts absent from the training data.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def likelihoods(self, texts: list[str]) -> list[np.ndarray | None]:
        """Return each text's language likelihoods, summing to one, or None if it has no letters."""
        buckets, offsets = _hash_trigrams(texts)
        nonempty_mask = np.diff(offsets) > 0
        starts = offsets[:-1][nonempty_mask]
        log_scores = np.column_stack(
            [
                np.add.reduceat(row[buckets], starts, dtype=float)
                for row in self.log_probabilities
            ]
        )
        odds = np.exp((log_scores - log_scores.max(axis=1, keepdims=True)) / _OVERLAP)
        normalised = iter(odds / odds.sum(axis=1, keepdims=True))
        return [
            next(normalised) if has_letters else None for has_letters in nonempty_mask
        ]


def parse_language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag such as ``en-GB``, or null if it has none."""
    code = lower(regexp_extract(tag, r"^\s*([A-Za-z]{2,3})(?![A-Za-z0-9])", 1))
    return when(~code.isin("", UNDETERMINED), code)


def extract_declared_language(html: Column) -> Column:
    """Extract the ``html`` element's language tag, falling back to a content-language ``meta``."""
    value_pattern = r"""\s*=\s*["']?\s*([\w-]+)"""
    root_pattern = rf"(?i)<html\b[^<>]*?\s(?:xml:)?lang{value_pattern}"
    meta_pattern = (
        rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{value_pattern}"
    )
    root_tag = regexp_extract(html, root_pattern, 1)
    return when(root_tag != "", root_tag).otherwise(
        regexp_extract(html, meta_pattern, 1)
    )


def fit_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Fit a trigram model on all rows with a ``text`` and a language tag ``lang``.

    Model size depends only on the number of languages, which must not exceed ``MAX_LANGUAGES``.
    If no labelled text contains letters, the model contains only ``und``.
    """
    training_df = labelled_df.select(
        parse_language_code(col("lang")).alias("lang"), "text"
    ).dropna(subset="lang")
    if training_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    ship_package(training_df.sparkSession)
    partial_counts_df = training_df.mapInArrow(
        _count_trigrams, "lang STRING, bucket LONG, seen LONG"
    )
    table = (
        partial_counts_df.groupBy("lang", "bucket")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )

    languages = pc.unique(table["lang"]).sort()
    counts = np.zeros((len(languages) + 1, _BUCKETS))
    language_indices = pc.index_in(table["lang"], languages).to_numpy()
    counts[language_indices, table["bucket"].to_numpy()] = table["seen"].to_numpy()
    # Witten-Bell smoothing: languages with more distinct trigrams give unseen ones more mass.
    num_distinct = np.count_nonzero(counts, axis=1, keepdims=True).clip(1)
    smoothed = (counts + num_distinct / _BUCKETS) / (
        counts.sum(axis=1, keepdims=True) + num_distinct
    )
    return LanguageModel(
        (*languages.to_pylist(), UNDETERMINED), np.log(smoothed).astype("f4")
    )


def identify_languages(
    df: DataFrame, model: LanguageModel, prior_strength: float = PRIOR_STRENGTH
) -> DataFrame:
    """Predict the language of each row of ``id``, ``text``, ``declared`` and ``host``.

    Returns ``id``, ``language``, its posterior as ``confidence``, and the text-only prediction
    ``text_language``. Each parent prior has a pseudo-count of ``prior_strength`` pages, and a row's
    own vote is excluded from its priors (leave-one-out).

    Null texts and texts without letters get ``und`` with confidence 0; others are scored in full.
    Null or unknown declared languages are ignored, and rows without a host share one prior. Ties
    are broken by language name. Ids may be of any type, null or duplicated: every row is scored
    and contributes a vote. Other columns are ignored, and empty input yields empty output.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    declared = parse_language_code(col("declared"))
    votes = map_texts(
        "text", lambda texts: broadcast_model.value.likelihoods(texts), "ARRAY<DOUBLE>"
    )
    scored_df = df.select(
        "id",
        when(declared.isin(*model.languages), declared).alias("declared"),
        coalesce("host", lit("")).alias("host"),
        votes.alias("votes"),
    )
    scored_df = materialize(scored_df, "language-votes")
    corpus_prior, declared_likelihood = _estimate_prior_and_likelihood(
        scored_df, model.languages, prior_strength
    )

    prior = _suffix_prior(model.languages, corpus_prior)
    for level in ("suffix", "domain", "host"):
        prior = _smooth_with_prior(level, prior, prior_strength)
    joint = zip_with(
        zip_with("votes", prior, _multiply), declared_likelihood, _multiply
    )
    joint_df = scored_df.join(
        _aggregate_host_votes(scored_df, len(model.languages)), "host", "left"
    ).select("id", "votes", joint.alias("joint"))

    def argmax_language(scores_col: str) -> Column:
        position = array_position(scores_col, array_max(scores_col)).cast("int")
        return coalesce(
            get(lit(list(model.languages)), position - 1), lit(UNDETERMINED)
        )

    total = aggregate("joint", lit(0.0), lambda acc, x: acc + x)
    return joint_df.select(
        "id",
        argmax_language("joint").alias("language"),
        coalesce(try_divide(array_max("joint"), total), lit(0.0)).alias("confidence"),
        argmax_language("votes").alias("text_language"),
    )


def is_accepted(
    languages: Collection[str] | None = None, min_confidence: float = MIN_CONFIDENCE
) -> Column:
    """Check that a prediction meets ``min_confidence`` for ``languages`` (default: any known)."""
    language = col("language")
    is_allowed = (
        language != UNDETERMINED if languages is None else language.isin(*languages)
    )
    return is_allowed & (col("confidence") >= min_confidence)


def to_language_input(docs: DataFrame, key: Column) -> DataFrame:
    """Build :func:`identify_languages` input: ``lang`` as ``declared``, ``source`` as ``host``."""
    return docs.select(key, "text", "lang", "source").toDF(
        "id", "text", "declared", "host"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return documents that satisfy :func:`is_accepted`, preserving all columns and duplicates."""
    key = row_key("doc_id", "text", "lang", "source")
    predictions_df = identify_languages(to_language_input(docs, key), model)
    rejected_df = predictions_df.filter(~is_accepted(languages, min_confidence))
    return anti_join_keys(docs, key, rejected_df.select("id"))


def _hash_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, and per-text offsets."""
    codes, offsets = to_code_points(texts)
    is_letter = classify_chars(codes) <= CharClass.CAPITAL.value
    letters = fold_word_chars(codes) * is_letter
    prev_factor, mid_factor, next_factor = _TRIGRAM_FACTORS
    hashes = (
        np.roll(letters, 1) * prev_factor
        + letters * mid_factor
        + np.roll(letters, -1) * next_factor
    )
    letter_indices = np.flatnonzero(is_letter)
    buckets = (hashes[letter_indices] >> (32 - _BUCKET_BITS)).astype(np.intp)
    return buckets, np.searchsorted(letter_indices, offsets)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            counts = counts_by_language.setdefault(
                language.as_py(), np.zeros(_BUCKETS, np.int64)
            )
            for chunk in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                counts += np.bincount(_hash_trigrams(chunk)[0], minlength=_BUCKETS)
    for language, counts in counts_by_language.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "seen": counts[buckets],
            }
        )


def _multiply(a: Column, b: Column) -> Column:
    return a * b


def _sum_votes(votes_col: str, num_languages: int) -> Column:
    return array(*(F.sum(col(votes_col)[i]) for i in range(num_languages)))


def _estimate_prior_and_likelihood(
    scored_df: DataFrame, languages: tuple[str, ...], prior_strength: float
) -> tuple[np.ndarray, Column]:
    """Estimate the corpus-level prior and each row's P(declared | language) for every language."""
    num_languages = len(languages)
    votes_df = (
        scored_df.dropna(subset="votes")
        .groupBy("declared")
        .agg(_sum_votes("votes", num_languages))
    )
    votes = {declared: np.array(sums) for declared, sums in votes_df.collect()}
    total_votes = sum(votes.values(), np.ones(num_languages))

    confusion_prior = (
        _INITIAL_DECLARED_ACCURACY * np.eye(num_languages)
        + (1 - _INITIAL_DECLARED_ACCURACY) / num_languages
    )
    confusion = prior_strength * confusion_prior + [
        votes.get(name, np.zeros(num_languages)) for name in languages
    ]
    confusion /= confusion.sum(axis=0)
    likelihood_map = map_from_arrays(lit(list(languages)), array(*map(lit, confusion)))
    likelihood = coalesce(
        try_element_at(likelihood_map, col("declared")), lit(np.ones(num_languages))
    )
    return total_votes / total_votes.sum(), likelihood


def _aggregate_host_votes(scored_df: DataFrame, num_languages: int) -> DataFrame:
    """Return each host's vote totals and page counts at the host, domain and suffix levels."""
    hosts_df = (
        scored_df.dropna(subset="votes")
        .groupBy("host")
        .agg(
            _sum_votes("votes", num_languages).alias("host_votes"),
            count("*").alias("host_pages"),
        )
        .withColumn("domain", urls.registered_domain(col("host")))
        .withColumn("suffix", urls.suffix(col("host")))
    )
    joined_df = hosts_df = materialize(hosts_df, "host-votes")
    for level in ("domain", "suffix"):
        votes = _sum_votes("host_votes", num_languages).alias(f"{level}_votes")
        page_count = F.sum("host_pages").alias(f"{level}_pages")
        joined_df = joined_df.join(
            aggregate_for_skew_join(hosts_df, level, votes, page_count), level
        )
    return joined_df


def _suffix_prior(languages: tuple[str, ...], corpus_prior: np.ndarray) -> Column:
    """Return the language prior for a suffix before observing any of its pages."""
    prior = lit(corpus_prior)
    for language, one_hot in zip(languages, np.eye(len(languages))):
        if language in SUFFIXES_BY_LANGUAGE:
            country_prior = lit(
                _INITIAL_DECLARED_ACCURACY * one_hot
                + (1 - _INITIAL_DECLARED_ACCURACY) * corpus_prior
            )
            has_country_suffix = col("suffix").isin(*SUFFIXES_BY_LANGUAGE[language])
            prior = when(has_country_suffix, country_prior).otherwise(prior)
    return prior


def _smooth_with_prior(
    level: str, parent_prior: Column, prior_strength: float
) -> Column:
    """Compute the Dirichlet posterior mean from the parent prior and leave-one-out votes."""
    other_votes = zip_with(
        f"{level}_votes",
        "votes",
        lambda total, row_vote: greatest(total - row_vote, lit(0.0)),
    )
    total_weight = col(f"{level}_pages") - 1 + prior_strength
    return zip_with(
        other_votes,
        parent_prior,
        lambda votes, prob: (votes + prior_strength * prob) / total_weight,
    )

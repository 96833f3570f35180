"""Licence detection by the Dice coefficient over word bigrams, as one shuffle-free projection.

Dice is ``2 |A & B| / (|A| + |B|)``. To reach a threshold t, both sets and their intersection must
be at least ``t / (2 - t)`` times the size of either set. This bound gives two filters: a template
is compared only with documents that contain enough of its bigrams, and then only with passages of
similar size. Template-length sliding windows detect notices embedded in longer sentences.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from viewguard.llm.license_templates import TEMPLATES, LICENSE_CATEGORIES
from viewguard.llm.text import word_list

MIN_DICE = 0.8

# A licence may be the whole text, a paragraph, a line, or a sentence within or across lines.
_PASSAGE_BREAKS = (r"\n\s*\n", r"\n", r"(?<=[.!?])\s+|\n\s*\n", r"(?<=[.!?])\s+|\n")
# Templates this short also occur in ordinary prose, so they must start or end a clause.
_PHRASE_BIGRAMS = 2
_CLAUSE_BREAKS = (r"[^\p{L}\p{M}\p{N}\h]", r"[^\p{L}\p{M}\p{N}\h\s]|\n\s*\n")
# Text that varies between copies of a licence: the copyright holder, year and URLs.
_VARIABLE_PARTS = (
    r"copyright[ \t]*+(?:\(c\)|©|\d{4})[^\n.,;]{0,80}+(?=[\n.,;]|\z)|https?://\S*\w"
)
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    categories: Mapping[str, str] = LICENSE_CATEGORIES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Detect licences in each row of ``doc_id`` and ``text``.

    ``templates`` are (licence, text) pairs. A passage matches the template with the highest Dice
    coefficient if it is at least ``min_dice``; ties are broken by licence name. Returns ``doc_id``,
    the best match's ``license``, category (``terms``) and ``dice``, all null if nothing matches,
    and the sorted array of all matched ``licenses``.

    Within passages, a template-length window matches if it contains all the template's bigrams, or
    if it reaches ``min_dice`` and outscores every overlapping window of another licence. A template
    of up to three words must instead match exactly at the start or end of a clause.

    Texts are scanned without truncation; null and empty texts match nothing. Null ids and duplicate
    rows are preserved, other columns are ignored, and empty input yields empty output.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be in (0, 1]")
    min_size_ratio = min_dice / (2 - min_dice) - _EPSILON
    catalogue, vocabulary = _build_template_literals(docs.sparkSession, templates)

    def find_candidates(doc_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            min_overlap = min_size_ratio * F.size(template["bigrams"])
            overlap = F.size(array_intersect(template["bigrams"], doc_bigrams))
            return (F.size(doc_bigrams) >= min_overlap) & (overlap >= min_overlap)

        return F.filter(catalogue, has_min_overlap)

    def find_matches(text: Column) -> Column:
        def match_candidates(candidates: Column) -> Column:
            segments = concat(
                array(text), *(split(text, sep) for sep in _PASSAGE_BREAKS)
            )
            passages = transform(array_distinct(segments), _bigram_set)
            passage_matches = transform(
                passages,
                lambda passage: _best_template_match(
                    passage, candidates, min_size_ratio
                ),
            )
            phrases = F.filter(
                candidates, lambda template: template["length"] <= _PHRASE_BIGRAMS
            )
            long_templates = F.filter(
                candidates, lambda template: template["length"] > _PHRASE_BIGRAMS
            )
            hits = concat(
                F.filter(passage_matches, lambda hit: hit.dice >= min_dice),
                _phrase_matches(text, phrases),
                _let(
                    long_templates,
                    lambda window_templates: _window_matches(
                        text, window_templates, min_dice
                    ),
                ),
            )
            return when(F.size(candidates) > 0, hits).otherwise(array())

        return _let(
            _let(array_intersect(_bigrams(text), vocabulary), find_candidates),
            match_candidates,
        )

    # A notice may directly follow a holder's name, so also scan with the variable parts intact.
    text_variants = array_distinct(
        array(_normalise_text(col("text")), _normalise_spelling(col("text")))
    )
    matches_df = docs.select(
        "doc_id", flatten(transform(text_variants, find_matches)).alias("matches")
    )
    best_match = array_max("matches")
    license_ids = array_sort(array_distinct(col("matches")["license"]))
    category_map = _nested_literal(dict(categories), "MAP<STRING, STRING>")
    return matches_df.select(
        "doc_id",
        best_match["license"].alias("license"),
        try_element_at(category_map, best_match["license"]).alias("terms"),
        best_match["dice"].alias("dice"),
        coalesce(license_ids, array()).alias("licenses"),
    )


def _best_template_match(
    passage: Column, candidates: Column, min_size_ratio: float
) -> Column:
    """Return the best match among candidates within the size bounds, or null if there are none."""

    def is_within_size_bounds(template: Column) -> Column:
        size = F.size(template["bigrams"])
        return F.size(passage).between(min_size_ratio * size, size / min_size_ratio)

    def score_template(template: Column) -> Column:
        overlap = F.size(array_intersect(passage, template["bigrams"]))
        return _make_match_struct(
            template, 2 * overlap / (F.size(passage) + F.size(template["bigrams"]))
        )

    return array_max(
        transform(F.filter(candidates, is_within_size_bounds), score_template)
    )


def _phrase_matches(text: Column, phrases: Column) -> Column:
    """Return matches for the phrase templates that start or end a clause of the text."""
    clauses = array_distinct(concat(*(split(text, sep) for sep in _CLAUSE_BREAKS)))

    def matches_any_clause(phrase: Column) -> Column:
        def is_at_boundary(clause: Column) -> Column:
            boundary_slices = (
                F.slice(clause, start, phrase["length"])
                for start in (1, -phrase["length"])
            )
            return array_contains(
                array(*map(array_distinct, boundary_slices)), phrase["bigrams"]
            )

        return exists(transform(clauses, _bigrams), is_at_boundary)

    return transform(
        F.filter(phrases, matches_any_clause),
        lambda phrase: _make_match_struct(phrase, lit(1.0)),
    )


def _window_matches(text: Column, candidates: Column, min_dice: float) -> Column:
    """Match template-length sliding windows that start with one of the template's bigrams.

    Notices differ by only a few words, so an inexact match must outscore all overlapping matches
    of other licences.
    """
    max_length = array_max(candidates["length"])

    def find_windows(bigrams: Column) -> Column:
        def find_windows_at(bigram: Column, offset: Column) -> Column:
            def score_window(template: Column) -> Column:
                window = array_distinct(
                    F.slice(bigrams, offset + 1, template["length"])
                )
                size = F.size(template["bigrams"])
                overlap = F.size(array_intersect(window, template["bigrams"]))
                # Avoid inflating the score of a window truncated by the end of the text.
                dice = 2 * overlap / (greatest(F.size(window), size) + size)
                return struct(
                    _make_match_struct(template, dice).alias("hit"),
                    offset.alias("start"),
                    (offset + template["length"]).alias("end"),
                )

            matching_templates = F.filter(
                candidates, lambda template: array_contains(template["bigrams"], bigram)
            )
            return F.filter(
                transform(matching_templates, score_window),
                lambda span: span.hit.dice >= min_dice,
            )

        return transform(bigrams, find_windows_at)

    def resolve_overlaps(spans_by_start: Column) -> Column:
        def should_keep(span: Column) -> Column:
            def suppresses_span(other: Column) -> Column:
                overlaps = (other.start < span.end) & (span.start < other.end)
                license_differs = other.hit.license != span.hit.license
                return overlaps & license_differs & (other.hit.dice >= span.hit.dice)

            nearby_spans = F.slice(
                spans_by_start,
                greatest(span.start - max_length, lit(0)) + 1,
                2 * max_length,
            )
            return (span.hit.dice == 1) | ~exists(
                flatten(nearby_spans), suppresses_span
            )

        return F.filter(flatten(spans_by_start), should_keep)["hit"]

    return _let(_let(_bigrams(text), find_windows), resolve_overlaps)


def _make_match_struct(template: Column, dice: Column) -> Column:
    """Build a match struct with fields ordered so that the best match sorts last."""
    return struct(
        dice.alias("dice"),
        template["priority"].alias("priority"),
        template["license"].alias("license"),
    )


def _build_template_literals(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[Column, Column]:
    """Build literal columns for the template catalogue and its bigram vocabulary."""
    sorted_templates = sorted(templates)
    template_texts = _nested_literal(
        [text for _, text in sorted_templates], "ARRAY<STRING>"
    )
    bigrams_expr = transform(
        template_texts, lambda text: _bigrams(_normalise_text(text))
    )
    template_bigrams = spark.range(1, numPartitions=1).select(bigrams_expr).first()[0]
    catalogue = [
        {
            "license": license_id,
            "priority": -i,
            "length": len(bigrams),
            "bigrams": [*dict.fromkeys(bigrams)],
        }
        for i, ((license_id, _), bigrams) in enumerate(
            zip(sorted_templates, template_bigrams)
        )
        if bigrams
    ]
    vocabulary = sorted(
        {bigram for template in catalogue for bigram in template["bigrams"]}
    )
    fields = "license: STRING, priority: INT, length: INT, bigrams: ARRAY<LONG>"
    return _nested_literal(catalogue, f"ARRAY<STRUCT<{fields}>>"), _nested_literal(
        vocabulary, "ARRAY<LONG>"
    )


def _normalise_spelling(text: Column) -> Column:
    return replace(lower(text), lit("licence"), lit("license"))


def _normalise_text(text: Column) -> Column:
    return regexp_replace(_normalise_spelling(text), _VARIABLE_PARTS, "")


def _bigrams(text: Column) -> Column:
    def hash_word_pairs(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return transform(next_words, lambda word, i: xxhash64(get(words, i), word))

    return _let(word_list(text), hash_word_pairs)


def _bigram_set(text: Column) -> Column:
    return array_distinct(_bigrams(text))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)

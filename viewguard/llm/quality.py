"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

A line's label depends on its own features and on the features and labels of adjacent lines. A
document's score is the length-weighted mean of its lines' probabilities of being good.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from viewguard.llm.crf import LinearChainCRF, fit_crf
from viewguard.llm.tasks import map_texts
from viewguard.llm.text import (
    CharClass,
    to_code_points,
    distinct,
    find_words,
    classify_chars,
)
from viewguard.storage.scratch import materialize

MIN_SCORE = 0.3
MAX_TRAINING_DOCUMENTS = 5_000
MAX_TRAINING_LINES = 200_000

_NUM_LINE_FEATURES = len(CharClass) + 8
_SHORT_WORD_LENGTH = 3


class _Lines(NamedTuple):
    """The document index, line number, length and features of each non-blank line in a batch."""

    owners: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A fitted line quality classifier. Predictions depend only on the text."""

    centre: np.ndarray
    spread: np.ndarray
    chain: LinearChainCRF

    def score(self, text: Column | str) -> Column:
        """Return the expected fraction (0 to 1) of the text in good lines; 0 if null or blank."""

        def score_chunk(texts: list[str]) -> np.ndarray:
            lines, good_probs = self._judge(texts)
            doc_lengths = np.bincount(lines.owners, lines.lengths, len(texts))
            return np.bincount(
                lines.owners, lines.lengths * good_probs, len(texts)
            ) / doc_lengths.clip(1)

        return map_texts(text, score_chunk, "DOUBLE")

    def line_labels(self, text: Column | str) -> Column:
        """Return the 1-based line number, marginal probability and label of each non-blank line."""

        def label_chunk(texts: list[str]) -> list[list[tuple]]:
            lines, good_probs = self._judge(texts)
            labels: list[list[tuple]] = [[] for _ in texts]
            for doc_index, line_number, prob in zip(
                lines.owners, lines.numbers.tolist(), good_probs.tolist()
            ):
                labels[doc_index].append((line_number, prob, prob >= 0.5))
            return labels

        return map_texts(
            text,
            label_chunk,
            "ARRAY<STRUCT<line_no: INT, p_good: DOUBLE, good: BOOLEAN>>",
        )

    def _judge(self, texts: list[str]) -> tuple[_Lines, np.ndarray]:
        lines = _extract_line_features(texts)
        is_first = np.diff(lines.owners, prepend=-1) != 0
        features = _add_context_features(
            (lines.features - self.centre) / self.spread, is_first
        )
        return lines, self.chain.marginals(features, is_first)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> QualityModel:
    """Fit a model on documents (``doc_id``, ``text``) and their labels (``doc_id``, ``quality``).

    The training sample is the ``max_documents`` labelled ids in ``docs`` with the lowest hashes,
    limited to whole documents that fit within ``max_lines`` lines in total. Null ids and labels
    other than 0 and 1 are ignored. If an id has multiple labels, the lowest is used. Without
    training data, the model predicts 0.5 for every line.

    Labels are per document, but bad documents also contain good lines. Lines therefore inherit
    their document's label, a per-line model corrects these labels, and the CRF trains on the result.
    """
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    lines, weak_labels = _collect_lines(sample, max_documents, max_lines)
    if not len(weak_labels):
        uniform_crf = LinearChainCRF(
            np.zeros(3 * _NUM_LINE_FEATURES + 3), np.zeros((2, 2))
        )
        return QualityModel(
            np.zeros(_NUM_LINE_FEATURES), np.ones(_NUM_LINE_FEATURES), uniform_crf
        )

    mean = lines.features.mean(axis=0)
    std = lines.features.std(axis=0).clip(0.05)
    scaled_features = (lines.features - mean) / std
    is_first = np.diff(lines.owners, prepend=-1) != 0
    corrected_labels = _correct_labels(lines, scaled_features, weak_labels)
    return QualityModel(
        mean,
        std,
        fit_crf(
            _add_context_features(scaled_features, is_first), is_first, corrected_labels
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 good, 0 bad) per row, including duplicates.

    Texts are scored without truncation; null and blank texts score 0. Ids pass through unchanged,
    other columns are ignored, and empty input produces empty output.
    """
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that :func:`score_quality` predicts to be good, preserving all columns."""
    return docs.filter(model.score("text") >= min_score)


def _extract_line_features(texts: list[str]) -> _Lines:
    positions, line_texts, is_duplicate = [], [], []
    for doc_index, text in enumerate(texts):
        seen = set()
        for line_number, line in enumerate(map(str.strip, text.split("\n")), 1):
            if line:
                positions.append((doc_index, line_number))
                line_texts.append(line)
                is_duplicate.append(line in seen)
                seen.add(line)
    doc_indices, line_numbers = np.array(positions, np.int64).reshape(-1, 2).T
    code_points, offsets = to_code_points(line_texts)
    char_classes = classify_chars(code_points)
    lengths = np.diff(offsets) - 1
    num_lines = len(line_texts)
    bin_indices = (
        np.repeat(np.arange(num_lines) * len(CharClass), lengths + 1) + char_classes
    )
    class_counts = np.bincount(
        bin_indices, minlength=num_lines * len(CharClass)
    ).reshape(num_lines, len(CharClass))

    words = find_words(code_points)
    word_counts = np.diff(np.searchsorted(words.starts, offsets))
    word_to_line = np.repeat(np.arange(num_lines), word_counts)
    line_word_keys = (word_to_line << 32) | (words.hashes >> 32).astype(np.int64)

    def average_over_words(
        line_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(line_indices, values, num_lines) / word_counts.clip(1)

    features = np.column_stack(
        [
            np.sqrt(class_counts / (lengths[:, None] + 1)),
            np.log1p(lengths),
            np.log1p(average_over_words(word_to_line, words.lengths)),
            average_over_words(word_to_line, words.lengths <= _SHORT_WORD_LENGTH),
            average_over_words(
                word_to_line[1:], line_word_keys[1:] == line_word_keys[:-1]
            ),
            average_over_words(distinct(line_word_keys) >> 32),
            char_classes[offsets[:-1]] == CharClass.CAPITAL,
            char_classes[offsets[1:] - 2] == CharClass.STOP,
            is_duplicate,
        ]
    )
    return _Lines(doc_indices, line_numbers, lengths, features)


def _add_context_features(features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, first and last line flags, and a bias term."""
    is_last = np.roll(is_first, -1)
    prev_features = np.roll(features, 1, axis=0) * ~is_first[:, None]
    next_features = np.roll(features, -1, axis=0) * ~is_last[:, None]
    return np.column_stack(
        [
            features,
            prev_features,
            next_features,
            is_first,
            is_last,
            np.ones(len(is_first)),
        ]
    )


def _collect_lines(
    sample: DataFrame, max_documents: int, max_lines: int
) -> tuple[_Lines, np.ndarray]:
    """Extract the sample's line features on the executors and collect them with document labels."""

    def extract_features(texts: list[str]) -> list[np.ndarray]:
        lines = _extract_line_features(texts)
        matrix = np.column_stack([lines.numbers, lines.lengths, lines.features])
        boundaries = np.searchsorted(lines.owners, np.arange(1, len(texts)))
        return [doc_matrix.ravel() for doc_matrix in np.split(matrix, boundaries)]

    num_columns = _NUM_LINE_FEATURES + 2
    doc_features = sample.select(
        xxhash64("doc_id", "text").alias("rank"),
        "quality",
        map_texts("text", extract_features, "ARRAY<DOUBLE>").alias("lines"),
    )
    doc_features = materialize(doc_features, "training-lines")
    sizes = doc_features.select("rank", F.size("lines")).distinct().orderBy("rank")
    selected_ranks = []
    remaining_capacity = max_lines * num_columns
    for rank, size in sizes.limit(max_documents).collect():
        if size <= remaining_capacity:
            selected_ranks.append(f"{rank}L")
            remaining_capacity -= size
    selected_docs = doc_features.filter(
        f"rank IN ({', '.join(selected_ranks) or 'NULL'})"
    ).dropDuplicates(["rank"])
    arrow_table = selected_docs.toArrow().sort_by("rank")
    values = arrow_table["lines"].combine_chunks()
    matrix = values.flatten().to_numpy().reshape(-1, num_columns)
    doc_indices = pc.list_parent_indices(values).to_numpy()[::num_columns]
    labels = arrow_table["quality"].to_numpy().astype(np.int64)[doc_indices]
    return _Lines(doc_indices, matrix[:, 0], matrix[:, 1], matrix[:, 2:]), labels


def _correct_labels(
    lines: _Lines, scaled_features: np.ndarray, weak_labels: np.ndarray
) -> np.ndarray:
    """Flip labels that a per-line model contradicts, if they cover little of their document."""
    is_first = np.ones(len(weak_labels), bool)
    features = np.column_stack([scaled_features, is_first])
    predictions = (
        fit_crf(features, is_first, weak_labels).marginals(features, is_first) >= 0.5
    )
    mismatched_lengths = np.bincount(
        lines.owners, lines.lengths * (predictions != weak_labels)
    )
    should_relabel = mismatched_lengths < MIN_SCORE * np.bincount(
        lines.owners, lines.lengths
    )
    return np.where(should_relabel[lines.owners], predictions, weak_labels)

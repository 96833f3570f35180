"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
auxiliary tables. All but the last only filter rows, preserving their values and any extra columns.
Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewguard.llm.decontamination import drop_contaminated
from viewguard.llm.language import fit_language_model, filter_by_language
from viewguard.llm.mixing import sample_mixture
from viewguard.llm.near_duplicates import drop_near_duplicates
from viewguard.llm.quality import drop_low_quality
from viewguard.llm.queries import (
    MIXTURE_TARGETS,
    train_domain_model,
    train_quality_model,
)
from viewguard.llm.tables import load_corpus_table
from viewguard.storage.scratch import materialize


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the corpus languages with high confidence.

    Null texts and texts without letters are dropped. A null ``lang`` or ``source`` is ignored.
    """
    return filter_by_language(docs, fit_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the line-level quality classifier; drop null and blank texts."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster, plus rows with a null ID."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item; null and empty texts stay."""
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target domain mixture, adding ``domain``, ``rate`` and ``copy``."""
    return sample_mixture(docs, train_domain_model(docs), MIXTURE_TARGETS)


STAGES = [
    ("language_id", filter_language),
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

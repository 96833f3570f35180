"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, struct

from viewguard.llm import language, urls
from viewguard.llm.decontamination import find_contamination
from viewguard.llm.html_text import extract_main_text, main_text
from viewguard.llm.licenses import scan_licenses
from viewguard.llm.mixing import DomainModel, fit_domain_model, plan_mixture
from viewguard.llm.near_duplicates import cluster_near_duplicates
from viewguard.llm.quality import QualityModel, fit_quality_model, score_quality
from viewguard.llm.tables import load_corpus_table
from viewguard.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table
from viewguard.llm.vector_search import quantize, search_top_k
from viewguard.llm.warc.pages import read_pages, write_pages
from viewguard.storage.scratch import new_scratch_path

VECTOR_QUANTIZATION_SCALE = 256
QUERY_ID_STEP = 50
NUM_NEIGHBOURS = 5

URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)

# Target fraction of training tokens for each domain.
MIXTURE_TARGETS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the line quality classifier on ``docs``, excluding held-out labels."""
    labels = load_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~is_held_out()))


def train_domain_model(docs: DataFrame) -> DomainModel:
    """Train the domain classifier for ``MIXTURE_TARGETS``, using ``lang`` as the label."""
    labelled = docs.select("doc_id", "text", col("lang").alias("domain"))
    return fit_domain_model(labelled, MIXTURE_TARGETS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding by quantised inner product."""
    embeddings = load_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", VECTOR_QUANTIZATION_SCALE).alias("vector")
    )
    return search_top_k(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors, NUM_NEIGHBOURS
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give each domain its target share of tokens."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return plan_mixture(docs, train_domain_model(docs), MIXTURE_TARGETS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain a benchmark item, with the item and how much of it they hold."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return find_contamination(docs, load_corpus_table(spark, data_dir, "benchmark"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences and the licence category of the best match."""
    return scan_licenses(load_corpus_table(spark, data_dir, "documents"))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document (``doc_id``) and each page (``page_id``).

    Besides the text, pages use their declared language and host, and documents use their source.
    The documents' ``lang`` trains the text model (excluding the holdout set) and is not an input
    at prediction time.
    """
    docs = load_corpus_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(~is_held_out()))
    page_signals = load_corpus_table(spark, data_dir, "pages").select(
        "page_id",
        main_text("html").alias("text"),
        language.extract_declared_language(col("html")).alias("declared"),
        urls.site(col("url")).alias("host"),
    )
    doc_signals = docs.select("doc_id", "text", col("source").alias("host"))
    signals = page_signals.unionByName(doc_signals, allowMissingColumns=True)
    keyed = signals.withColumn("id", struct("doc_id", "page_id"))
    return language.identify_languages(keyed, model).select(
        "id.*",
        "language",
        "confidence",
        "text_language",
        language.is_accepted().alias("accepted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(load_corpus_table(spark, data_dir, "pages"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = load_corpus_table(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_near_duplicates(load_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL, or by its aliases' rules."""
    return classify_urls(
        load_corpus_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and return record and payload metadata."""
    path = new_scratch_path(spark, "page-archive")
    write_pages(load_corpus_table(spark, data_dir, "pages"), path)
    size = length("payload").cast("long")
    digest = sha2("payload", 256)
    archived = read_pages(spark, path, payload_bytes=size, payload_digest=digest)
    return archived.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )

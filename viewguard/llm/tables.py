"""Schemas and loader for the corpus tables, each stored as ``NAME.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>",
}


def load_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema, widening narrower stored types."""
    return spark.read.schema(CORPUS_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )

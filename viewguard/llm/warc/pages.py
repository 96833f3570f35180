"""Read and write pages as WARC records with payload deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    when,
)

from viewguard.llm.warc.source import read_warc, register
from viewguard.storage.scratch import materialize

MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE_SCHEMA = "record_type STRING, record_id STRING, refers_to STRING, page_id LONG, target_uri STRING"


def write_pages(
    pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Append one record per page (``page_id``, ``url``, ``html``) to the directory ``path``.

    The payload is the full HTML in UTF-8, or empty if it is null. Among pages with an identical
    payload of at least ``min_revisit_bytes``, the one with the smallest id is written as a
    ``response`` and the others as ``revisit`` records that refer to it. Duplicates of that row are
    also responses, and null ids sort last. The header for a null URL or id is omitted, other
    columns are ignored, and empty input produces an empty directory.
    """
    register(pages.sparkSession)
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", sha2("payload", 256)
    )
    duplicate_digests = (
        captures.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("pages"))
        .filter("pages > 1")
    )
    # Materialize so Spark knows the size and can broadcast it if small, avoiding a page shuffle.
    joined = captures.join(
        materialize(duplicate_digests, "repeated-payloads"), "digest", "left"
    )
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    records = joined.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _build_record_id("page_id").alias("record_id"),
        col("url").alias("target_uri"),
        "page_id",
        concat(lit("sha256:"), "digest").alias("payload_digest"),
        when(is_revisit, _build_record_id("original")).alias("refers_to"),
        when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit(http_head), length("payload").cast("string")).alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(path)


def read_pages(spark: SparkSession, path: str, **derived_cols: Column) -> DataFrame:
    """Read archived pages as ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``.

    A revisit takes its payload from the referenced response, with that response's page id as
    ``refers_to``; both are null if the response is missing. Pass named expressions over ``payload``
    as ``derived_cols`` to return those columns instead, which avoids shuffling payloads.
    """
    derived_cols = derived_cols or {"payload": col("payload")}

    def read_by_type(record_type: str, schema: str) -> DataFrame:
        records = read_warc(spark, path, col("record_type") == record_type, schema)
        return records.withColumnRenamed("target_uri", "url")

    common_cols = ["page_id", "url", "record_type"]
    responses = read_by_type(
        "response", f"{_CAPTURE_SCHEMA}, payload BINARY"
    ).withColumns(derived_cols)
    responses = materialize(
        responses.select("record_id", *common_cols, *derived_cols), "responses"
    )
    revisits = materialize(
        read_by_type("revisit", _CAPTURE_SCHEMA).select("refers_to", *common_cols),
        "revisits",
    )
    originals = responses.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original"),
        *derived_cols,
    )
    referenced = originals.join(
        revisits.select("refers_to").distinct(), "refers_to", "left_semi"
    )
    referenced = materialize(
        referenced.dropDuplicates(["refers_to"]), "revisited-responses"
    )
    return responses.select(
        *common_cols, lit(None).cast("long").alias("refers_to"), *derived_cols
    ).union(
        revisits.join(referenced, "refers_to", "left").select(
            *common_cols, "original", *derived_cols
        )
    )


def _build_record_id(page_id_col: str) -> Column:
    """Build a name-based UUID so that a revisit can reference its response without a lookup."""
    md5_hex = md5(concat_ws(" ", page_id_col, "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5_hex, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

"""Synthetic text generators and pure Python reference tokenization and shingling."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import make_arrow_table
from viewguard.llm.tables import CORPUS_TABLES

TEXT_SCHEMA = "doc_id BIGINT, text STRING"
DOCUMENT_SCHEMA = CORPUS_TABLES["documents"]
PAGE_SCHEMA = CORPUS_TABLES["pages"]

SYLLABLES = {
    "en": "th ing er wh ly ed ou sh ea na".split(),
    "de": "sch ung ei ver ge keit ä ü pf na".split(),
    "fr": "eau é oi que ment è aux ç elle na".split(),
    "es": "ción ado os ñ rr ja í ez ue na".split(),
}


def generate_words(seed, count, lang="en"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(count)
    ]


def prose(seed, lines=3, lang="en"):
    sentences = (
        " ".join(generate_words(f"{seed} {line}", 25, lang)) for line in range(lines)
    )
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(seed, lines=3):
    """Generate low-quality text using one of three corruption patterns, selected by the seed."""
    corrupt = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word}###",
        lambda word: f"{word} {word} {word} {word}",
    ][seed % 3]
    return "\n".join(
        " ".join(map(corrupt, line.split())) for line in prose(seed, lines).split("\n")
    )


def shingle_set(text, width=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    starts = range(max(len(words) - width + 1, 1 if words else 0))
    return {tuple(words[start : start + width]) for start in starts}


def add_conflicting_columns(df, *names):
    """Add placeholder columns whose names collide with the operator's internal columns."""
    return df.withColumns({name: lit("extra") for name in names})


def write_corpus(data_dir, **tables):
    """Write the corpus tables as Parquet, empty unless rows are given, and return the directory."""
    for name, ddl in CORPUS_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_corpus_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for name in CORPUS_TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(sql))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

"""Test that each stage drops only its target rows and that empty tables give empty results."""

import pytest

import corpus_pipeline
from tests.llm.support import junk, prose, add_conflicting_columns, write_corpus
from tests.support import row_multiset
from viewguard.llm import queries
from viewguard.llm.tables import load_corpus_table
from viewguard.storage.scratch import materialize


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    benchmark_text = prose("benchmark item", 1)
    texts = {
        n: (prose(n, 6, lang), lang)
        for n, lang in enumerate(30 * ["en", "en", "en", "de"])
    }
    texts |= {n: (junk(n), "en") for n in range(200, 230)}
    texts |= {300: (None, None), 301: ("", "en"), 302: ("1 2 3", "en")}
    texts |= {400: texts[0], 401: (f"{texts[1][0]} Thing.", "en")}
    texts |= {
        500: (f"{prose(500, 2000)}\n{benchmark_text}", "en"),
        None: (prose("no id"), None),
    }
    documents = [(n, text, lang, None, None) for n, (text, lang) in texts.items()]
    labels = [(n, int(n < 200), 0) for n in (*range(120), *range(200, 230))]
    data_dir = write_corpus(
        tmp_path,
        documents=[*documents, documents[2]],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    docs_df = add_conflicting_columns(
        load_corpus_table(spark, data_dir, "documents"), "score", "id", "rate"
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    dropped_ids_by_stage = [(300, 301, 302), range(200, 230), (2, 400, 401), [500]]
    for (name, stage), dropped_ids in zip(filter_stages, dropped_ids_by_stage):
        filtered_df = materialize(stage(spark, docs_df, data_dir), name)
        assert filtered_df.columns == docs_df.columns and not row_multiset(
            filtered_df
        ) - row_multiset(docs_df)
        assert sorted(
            row[0]
            for row in (row_multiset(docs_df) - row_multiset(filtered_df)).elements()
        ) == list(dropped_ids)
        docs_df = filtered_df
    domain_counts = row_multiset(mix_stage(spark, docs_df, data_dir).select("domain"))
    assert domain_counts["de",] / domain_counts.total() == pytest.approx(
        1 / 3, abs=0.05
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_vectors,
        queries.mixture_rates,
        queries.benchmark_leaks,
        queries.document_licenses,
        queries.corpus_languages,
        queries.page_texts,
        queries.quality_scores,
        queries.near_duplicate_classes,
        queries.url_verdicts,
        queries.archived_pages,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []

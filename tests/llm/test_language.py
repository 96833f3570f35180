"""Test that language metadata resolves ambiguous text but never overrides unambiguous text."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import DOCUMENT_SCHEMA, SYLLABLES, prose, add_conflicting_columns
from tests.support import row_multiset, frame, collect_rows
from viewguard.llm import language, queries, urls
from viewguard.llm.tables import load_corpus_table

LANGUAGE_INPUT_SCHEMA = "id STRING, text STRING, declared STRING, host STRING"
# A syllable shared by all four synthetic languages.
AMBIGUOUS_TEXT = "na"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (f"{lang.upper()}-x", prose(n, 9, lang))
        for lang in SYLLABLES
        for n in range(20)
    ]
    rows += [(None, "ignored"), ("not a tag!"[4:], "ignored"), ("en", None)]
    return language.fit_language_model(frame(spark, rows, "lang STRING, text STRING"))


def test_combines_text_host_and_declared_language_signals(spark, model):
    hosts = {
        "a.site.com": "de",
        "b.site.com": "en",
        "one.com": "es",
        "x.org": "fr",
        "y.org": "fr",
    }
    background_rows = [
        (None, prose(n, 1, lang), lang, host)
        for host, lang in hosts.items()
        for n in range(40)
    ]
    cases = {
        "by host": (AMBIGUOUS_TEXT, None, "a.site.com", "de"),
        "by its sibling host": (AMBIGUOUS_TEXT, None, "b.site.com", "en"),
        "by domain": (AMBIGUOUS_TEXT, None, "new.one.com", "es"),
        "by learnt suffix": (AMBIGUOUS_TEXT, "klingon", "new.org", "fr"),
        "by country suffix": (AMBIGUOUS_TEXT, None, "new.mx", "es"),
        "by declaration": (AMBIGUOUS_TEXT, "de-AT", None, "de"),
        "by text": (prose(99, 2, "es"), "de", "a.site.com", "es"),
        "by the whole text": (
            f"{prose(1, 500)}\n{prose(2, 4000, 'fr')}",
            None,
            None,
            "fr",
        ),
        "unknown script": (
            "Это совсем другой язык, его модель не видела.",
            "en",
            None,
            "und",
        ),
        "no letters": ("12 34 !", "en", "b.site.com", "und"),
        "empty": ("", None, "alone.net", "und"),
        "null": (None, None, None, "und"),
    }
    df = frame(
        spark,
        background_rows + [(name, *case[:3]) for name, case in cases.items()],
        LANGUAGE_INPUT_SCHEMA,
    )
    actual = collect_rows(
        language.identify_languages(
            add_conflicting_columns(df, "votes", "domain"), model
        )
    )
    assert len(actual) == len(background_rows) + len(cases)
    assert {row[0]: row[1] for row in actual if row[0]} == {
        n: c[3] for n, c in cases.items()
    }


def test_posterior_combines_likelihood_with_leave_one_out_prior(spark, model):
    texts = [AMBIGUOUS_TEXT, prose(1, 1, "de"), prose(2, 1, "de")]
    rows = [(str(n), text, None, "site.com") for n, text in enumerate(texts)]
    predictions_df = language.identify_languages(
        frame(spark, rows, LANGUAGE_INPUT_SCHEMA), model, prior_strength=3
    )
    likelihood, *other_likelihoods = model.likelihoods(texts)
    prior = (1 + likelihood + sum(other_likelihoods)) / (len(likelihood) + 3)
    for _ in ("suffix", "domain", "host"):
        prior = (sum(other_likelihoods) + 3 * prior) / (2 + 3)
    assert predictions_df.filter("id = '0'").first().confidence == pytest.approx(
        np.max(likelihood * prior) / (likelihood @ prior)
    )


def test_filter_drops_rejected_rows_and_preserves_accepted_rows(spark, model):
    accepted = 2 * [(1, prose(1), "en", "s", 0)] + [(None, prose(2), None, None, None)]
    rejected = [(1, prose(3, 3, "de"), "en", "s", 0), (None, None, "en", "s", 0)]
    docs = add_conflicting_columns(
        frame(spark, accepted + rejected, DOCUMENT_SCHEMA), "language", "id"
    )
    actual = row_multiset(language.filter_by_language(docs, model, ["en"]))
    assert actual == Counter((*row, "extra", "extra") for row in accepted)


def test_parses_declared_language_and_url_components(spark):
    pages = [
        ("<HTML class=x LANG='pt-BR'>", "https://me@WWW.Shop.co.uk.:80/a"),
        ('<html><meta content="de" http-equiv="Content-Language">', "http://10.0.0.1"),
        ('<html data-lang="fr">', None),
    ]
    site = urls.site(col("url"))
    parsed_df = frame(spark, pages, "html STRING, url STRING").select(
        language.extract_declared_language(col("html")),
        urls.registered_domain(site),
        urls.suffix(site),
    )
    assert collect_rows(parsed_df) == [
        ("pt-BR", "shop.co.uk", "uk"),
        ("de", "10.0.0.1", ""),
        ("", "", ""),
    ]


def test_held_out_accuracy(spark, sample_dir):
    docs = load_corpus_table(spark, sample_dir, "documents").filter(
        queries.is_held_out()
    )
    predictions_df = queries.corpus_languages(spark, sample_dir).join(docs, "doc_id")
    assert (
        predictions_df.selectExpr("avg(int(accepted AND language = lang))").first()[0]
        > 0.98
    )

"""Test URL rule matching against a Python reference, and block propagation across aliases."""

import re
from collections import Counter
from itertools import product
from urllib.parse import urljoin

from pyspark.sql.functions import col

from tests.llm.support import (
    PAGE_SCHEMA,
    get_executed_plan,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import row_multiset, frame, collect_rows
from viewguard.llm import queries, urls
from viewguard.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table


def reference_verdict(url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(rule), rule, action)
        for action, rule in queries.URL_RULES
        for domain, slash, path_prefix in [rule.partition("/")]
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, ALLOW))[1:]


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    hosts = ["com", "xcom", "WWW.Example.COM", "a.www.example.com", "myexample.com"]
    hosts += ["É.example.com", "a.net", ""]
    paths = [
        "",
        "/",
        "/en",
        "/en/x?to=http://a.net/fr/",
        "/EN/",
        "/fr/#top",
        "?/en/",
        "/es/\n",
    ]
    page_urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    page_urls += [
        None,
        "",
        "example.com/en/",
        "http://b.net:80/fr/",
        f"x://{'a.' * 50_000}net/es/",
    ]
    data_dir = write_corpus(
        tmp_path, pages=[(n, url, None) for n, url in enumerate(page_urls)]
    )
    verdicts_df = queries.url_verdicts(spark, data_dir)
    expected = [(n, *reference_verdict(url)) for n, url in enumerate(page_urls)]
    assert sorted(collect_rows(verdicts_df.drop("blocked_alias"))) == expected
    assert "Python" not in get_executed_plan(verdicts_df)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    def canonical_link(target):
        return f'<link href="{target}" rel="canonical">'

    blocked_url = "http://bad.org/x"
    pages = [
        (1, "http://a.org/1", 200_000 * " " + canonical_link(blocked_url)),
        (
            2,
            "https://a.org/dir/2",
            "<META http-equiv=refresh content='0; URL=../1#top'>",
        ),
        (3, "http://good.org/", canonical_link(blocked_url)),
        (4, "http://hop0.org", None),
        (
            5,
            "http://a.org/5",
            f"<!-- {canonical_link(blocked_url)} --><script>{canonical_link(blocked_url)}",
        ),
        (6, "http://m.a.org/1?utm_source=feed", ""),
        (7, "http://a.org/1?page=2", f'<link rel=stylesheet href="{blocked_url}">'),
        (8, "http://tie.org/", None),
        (None, blocked_url, None),
        (None, blocked_url, None),
    ]
    redirects = [(f"http://hop{n}.org/", f"http://hop{n + 1}.org/") for n in range(6)]
    redirects += [
        (blocked_url, "http://hop6.org/"),
        (None, blocked_url),
        ("junk", None),
    ]
    rules = [
        (BLOCK, "bad.org"),
        (ALLOW, "good.org/"),
        (BLOCK, "tie.org/"),
        (ALLOW, "tie.org/"),
    ]
    verdicts_df = classify_urls(
        add_conflicting_columns(
            frame(spark, pages, PAGE_SCHEMA), "host", "rule", "node", "verdict"
        ),
        build_rule_table(spark, [*rules, *rules, (None, "a.org")]),
        frame(spark, redirects, "url STRING, target STRING"),
    )
    assert row_multiset(
        verdicts_df.select("page_id", "rule", "verdict", "blocked_alias")
    ) == Counter(
        [(page_id, None, BLOCK, blocked_url) for page_id in (1, 2, 4, 6)]
        + [(3, "good.org/", ALLOW, None), (8, "tie.org/", ALLOW, None)]
        + [(5, None, ALLOW, None), (7, None, ALLOW, None)]
        + 2 * [(None, "bad.org", BLOCK, None)]
    )


def test_url_resolution_matches_urljoin(spark):
    bases = ["http://a.org", "https://a.org/b/c/d?q=1#f"]
    references = [
        "x",
        "./x/",
        "..",
        "../../../x?y=../z",
        "/x#g",
        "//b.org/x",
        "?y",
        "ftp://c.org/",
    ]
    pairs_df = frame(spark, product(bases, references), "base STRING, reference STRING")
    resolved_df = pairs_df.select(urls.resolve(col("reference"), col("base")))
    assert collect_rows(resolved_df) == [
        (urljoin(*pair),) for pair in product(bases, references)
    ]

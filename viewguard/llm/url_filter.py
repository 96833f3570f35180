"""URL allowlist and blocklist filtering, with blocks propagated to aliases.

Redirects and canonical links indicate that two URLs serve the same page. The connected components
of this link graph are the alias groups. If a rule blocks any URL in a group, the others are blocked
too, unless a rule explicitly allows them. Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from viewguard.llm import urls
from viewguard.llm.components import connected_components
from viewguard.llm.frames import aggregate_for_skew_join
from viewguard.storage.scratch import materialize

ALLOW = "allow"
BLOCK = "block"

# Also match HTML comments and scripts so that any tags inside them are skipped.
_HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|((?:link\b[^<>]*?\srel\s*=\s*["']?canonical|meta\b[^<>]*?=\s*["']?refresh)\b[^<>]*))"""
)
_TAG_TARGET = r"""(?i)(?:\shref|[;,]\s*url)\s*=\s*["']?\s*([^"'\s]+)"""
_MIRROR_PREFIX = r"^(?:www|m)\.(?=[^/]*\.)"
_TRACKING_PARAMETER = r"(?<=[?&])(?:utm_\w+|fbclid|gclid|ref)=[^&]*&?"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Pairs such as ``("block", "example.com/en/")`` as ``action``, ``host`` and ``path``."""
    rows = []
    for action, rule in rules:
        host, slash, rest = rule.partition("/")
        rows.append({"action": action, "host": host, "path": slash + rest})
    rule_array = from_json(
        lit(json.dumps(rows)),
        "ARRAY<STRUCT<action: STRING, host: STRING, path: STRING>>",
    )
    return spark.range(1, numPartitions=1).select(inline(rule_array))


def extract_alias_targets(html: Column, url: Column) -> Column:
    """Extract a page's canonical link and meta refresh targets as absolute URLs."""
    tags = regexp_extract_all(coalesce(html, lit("")), lit(_HEAD_TAGS), 1)
    targets = transform(tags, lambda tag: regexp_extract(tag, _TAG_TARGET, 1))
    decoded = transform(
        array_remove(targets, ""), lambda x: regexp_replace(x, "&amp;", "&")
    )
    return array_compact(transform(decoded, lambda x: urls.resolve(x, url)))


def match_rules(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``action`` for each distinct matched ``url``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. Allow
    rules win ties on length. A null path matches every path; rules with no host or an unknown
    action are ignored. Rules are joined on host, so there is no limit on their number.
    """
    rules = rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != "")).select(
        lower("host").alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "action",
    )
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    url = col("url")
    url_parts = urls_df.select(
        "url", urls.host(url).alias("host"), urls.path(url).alias("path")
    )
    domains = [
        substring_index("host", ".", -depth) for depth in range(1, max_labels + 1)
    ]
    rule = concat("domain", "prefix")
    priority = struct(
        length(rule), col("action") == ALLOW, rule.alias("rule"), "action"
    )
    matches = (
        url_parts.withColumn("domain", explode(array_distinct(array(*domains))))
        .join(rules, "domain")
        .filter(col("path").startswith(col("prefix")))
    )
    best_matches = matches.groupBy("url").agg(F.max(priority).alias("best"))
    return best_matches.select("url", "best.rule", "best.action")


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page (``page_id``, ``url``, ``html``) as allowed or blocked.

    Aliases come from canonical links, meta refreshes and the crawler's ``redirects`` (``url``,
    ``target``), whose endpoints need not be in ``pages``. A page that declares no alias is treated
    as an alias of its URL with the ``www.`` or ``m.`` prefix and tracking parameters removed.

    Returns ``page_id``, ``host``, ``path``, the directly matched ``rule`` (see :func:`match_rules`)
    and the ``verdict``. A page with no matching rule is allowed unless an alias is blocked, in
    which case ``blocked_alias`` is the first such URL in sort order. A URL that is null or lacks
    ``://`` has an empty host and path, has no aliases, and is allowed. The full HTML is scanned and
    may be null. Null ids and duplicate rows are preserved, other columns are ignored, and empty
    input gives empty output.
    """
    url = col("url")
    crawled = pages.select(
        "page_id",
        "url",
        urls.resource(url).alias("node"),
        extract_alias_targets(col("html"), url).alias("targets"),
    )
    crawled = materialize(crawled, "crawled-urls")
    links = crawled.select("url", explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    all_urls = crawled.select("url").union(
        links.select(explode(array("url", "target")))
    )
    matches = materialize(match_rules(all_urls, rules), "ruled-urls")

    edges = links.select(urls.resource(url), urls.resource(col("target")))
    implicit_edges = crawled.filter(size("targets") == 0).select(
        "node", _normalise_resource(col("node"))
    )
    aliases = materialize(connected_components(edges.union(implicit_edges)), "aliases")
    blocked = matches.filter(col("action") == BLOCK).select(
        urls.resource(url).alias("node"), "url"
    )
    blocked_components = aggregate_for_skew_join(
        blocked.join(aliases, "node"), "component", F.min("url").alias("cause")
    )
    blocked_nodes = aliases.join(blocked_components, "component").select(
        "node", "cause"
    )

    blocked_alias = when(col("action").isNull(), col("cause"))
    return (
        crawled.join(matches, "url", "left")
        .join(blocked_nodes, "node", "left")
        .select(
            "page_id",
            urls.host(url).alias("host"),
            urls.path(url).alias("path"),
            "rule",
            coalesce("action", when(blocked_alias.isNull(), ALLOW), lit(BLOCK)).alias(
                "verdict"
            ),
            blocked_alias.alias("blocked_alias"),
        )
    )


def _normalise_resource(resource: Column) -> Column:
    stripped = regexp_replace(resource, f"{_MIRROR_PREFIX}|{_TRACKING_PARAMETER}", "")
    return regexp_replace(stripped, r"[?&]\z", "")

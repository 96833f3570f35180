"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with
decreasing weight. A container's score is then discounted by its link density. The top-scoring
container is selected, along with siblings that score well or appear to continue it.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from viewguard.llm.html_clutter import remove_clutter
from viewguard.llm.html_tree import (
    HEADING_TAGS,
    Block,
    Element,
    ElementRole,
    block_ranges,
    parse_page,
    subtree_sums,
)
from viewguard.llm.tasks import map_texts

# Fraction of a paragraph's score added to its parent, its grandparent, and so on.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
SIBLING_SHARE = 0.2
MAX_LINK_DENSITY = 0.5
MAX_SIBLING_LINK_DENSITY = 0.25

_ARTICLE_FACTOR = 3.0
_TITLE_FACTOR = 2.0
_CONTENT_FACTOR = 1.25
_DETACHED_FACTOR = 0.5
_FULL_PARAGRAPH_CHARS = 25
_LEAD_CHARS = 40
_PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
_ITEM_TAGS = frozenset("caption dd dt figcaption li td th tr".split())
# These tags group paragraphs within an article and are never the article container themselves.
_GROUPING_TAGS = frozenset(
    "blockquote dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
_COPYRIGHT_NOTICE = re.compile(r"©|copyright\s*(?:©|\(c\)|\d{4})", re.IGNORECASE)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add each page's main text as ``text`` and its length in code points as ``n_chars``.

    Drops ``html`` and overwrites any existing ``text`` or ``n_chars`` column. All other columns
    pass through unchanged, including nulls and duplicates. Pages are parsed in full regardless of
    length or nesting depth. Null HTML and pages with no article produce an empty string. Ties
    between containers go to the first one. An empty input produces an empty result.
    """
    extracted = pages.withColumn("text", main_text("html")).drop("html")
    return extracted.withColumn("n_chars", length("text").cast("long"))


def main_text(html: Column | str) -> Column:
    """Return a column of each page's article blocks in document order, separated by blank lines."""
    return map_texts(
        html, lambda pages: [article_text(page) for page in pages], "STRING"
    )


def article_text(html: str) -> str:
    """Extract the main text of a single page."""
    elements, blocks = parse_page(html)
    blocks = remove_clutter(elements, blocks)
    if not blocks:
        return ""
    char_counts = subtree_sums(
        elements, ((block.element, len(block.text)) for block in blocks)
    )
    link_chars = subtree_sums(
        elements, ((block.element, block.link_chars) for block in blocks)
    )
    link_density = {
        e: link_chars[e] / char_counts[e] for e in elements if char_counts[e]
    }
    detached = _find_detached_elements(elements, blocks)
    scores = _score_containers(elements, blocks, link_density, detached)
    best = max(link_density, key=lambda element: scores[element])
    if not scores[best]:
        return ""

    title_chars = subtree_sums(
        elements, ((e, char_counts[e]) for e in link_density if e.tag == "h1")
    )
    titles = {
        element
        for element in link_density
        if title_chars[element] == char_counts[element]
    }
    selected = _expand_to_siblings(
        best, scores, char_counts, link_density, set() if title_chars[best] else titles
    )
    excluded = set() if best in detached else detached
    selected -= excluded
    for element, density in link_density.items():
        is_menu = (
            density > MAX_LINK_DENSITY and element.tag not in _PROSE_TAGS | _ITEM_TAGS
        )
        if element.parent in selected and not is_menu and element not in excluded:
            selected.add(element)
    return "\n\n".join(block.text for block in blocks if block.element in selected)


def _score_containers(
    elements: list[Element],
    blocks: list[Block],
    link_density: dict[Element, float],
    detached: set[Element],
) -> Counter:
    block_counts = subtree_sums(elements, ((block.element, 1) for block in blocks))
    scoring_parent: dict[Element, Element | None] = {elements[0]: None}
    for element in elements[1:]:
        parent = element.parent
        skip_parent = (
            parent.tag in _GROUPING_TAGS or parent.purpose is ElementRole.HEADER
        )
        scoring_parent[element] = scoring_parent[parent] if skip_parent else parent

    scores: Counter = Counter()
    title_containers = set()
    for element, text, _ in blocks:
        score = min(1, len(text) / _FULL_PARAGRAPH_CHARS) + min(3, len(text) / 100)
        score += sum(map(text.count, ",，、،"))
        score *= _DETACHED_FACTOR if element in detached else 1
        is_plain_block = (
            block_counts[element] == 1 and element.purpose is not ElementRole.CONTENT
        )
        container = (
            (scoring_parent[element] or element)
            if is_plain_block or element.tag in _PROSE_TAGS
            else element
        )
        if element.tag == "h1":
            title_containers.add(container)
        for weight in ANCESTOR_WEIGHTS:
            scores[container] += weight * score
            if (container := scoring_parent[container]) is None:
                break
    for element in scores:
        scores[element] *= (
            (1 - link_density[element])
            * (_ARTICLE_FACTOR if element.tag == "article" else 1)
            * (_TITLE_FACTOR if element in title_containers else 1)
            * (_CONTENT_FACTOR if element.purpose is ElementRole.CONTENT else 1)
        )
    return scores


def _find_detached_elements(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Find elements outside the container of the title and lead paragraph that do not continue it.

    An element is detached if it precedes the title, starts with a copyright notice, or starts with
    a heading that skips a level, as sidebar widgets do.
    """
    h1_indices = [i for i, block in enumerate(blocks[:-1]) if block.element.tag == "h1"]
    if len(h1_indices) != 1 or len(blocks[h1_indices[0] + 1].text) < _LEAD_CHARS:
        return set()
    title_idx = h1_indices[0]
    first, last = block_ranges(elements, blocks)
    article_by_parent = {
        e.parent: e
        for e in elements[1:]
        if e in first and first[e] <= title_idx < last[e]
    }
    has_sections = any(block.element.tag == "h2" for block in blocks[title_idx:])

    def is_detached(sibling: Element) -> bool:
        article = article_by_parent[sibling.parent]
        first_block = blocks[first[sibling]]
        same_markup = article.classes and (sibling.tag, sibling.classes) == (
            article.tag,
            article.classes,
        )
        is_widget = (
            first_block.element.tag in HEADING_TAGS - {"h2"}
            and first_block.element is not sibling
        )
        return not (
            sibling is article or same_markup or sibling.purpose is ElementRole.CONTENT
        ) and (
            first[sibling] < title_idx
            or (is_widget and not has_sections)
            or _COPYRIGHT_NOTICE.match(first_block.text) is not None
        )

    detached = set()
    for element in (element for element in elements[1:] if element in first):
        if element.parent in detached or (
            element.parent in article_by_parent and is_detached(element)
        ):
            detached.add(element)
    return detached


def _expand_to_siblings(
    best: Element,
    scores: Counter,
    char_counts: Counter,
    link_density: dict[Element, float],
    titles: set[Element],
) -> set[Element]:
    """Return the best container, expanded to any enclosing ``article``, and its qualifying siblings."""
    min_score = SIBLING_SHARE * scores[best]
    article = best
    while article is not None and article.tag != "article":
        article = article.parent
    best = article or best
    while (
        best.parent is not None
        and char_counts[best.parent] == char_counts[best]
        and best.tag != "main"
    ):
        best = best.parent

    def should_include(sibling: Element) -> bool:
        if sibling in titles:
            return True
        if article is not None or best.tag == "main":
            # The markup explicitly defines where the article ends.
            return sibling.tag == best.tag and scores[sibling] >= min_score
        same_markup = (sibling.tag, sibling.classes) == (best.tag, best.classes)
        return link_density[sibling] <= MAX_SIBLING_LINK_DENSITY and (
            scores[sibling] >= min_score
            or sibling.tag in _PROSE_TAGS | _GROUPING_TAGS
            or (same_markup and (best.tag == "section" or best.classes != ""))
            or (same_markup and sibling.parent.purpose is ElementRole.CONTENT)
        )

    siblings = (
        other
        for other in link_density
        if other.parent is best.parent and other is not best
    )
    return {best, *filter(should_include, siblings)}

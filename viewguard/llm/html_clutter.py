"""Remove obvious boilerplate from a page before content scoring."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from viewguard.llm.html_tree import (
    HEADING_TAGS,
    Block,
    Element,
    ElementRole,
    block_ranges,
    subtree_sums,
)

_MAX_SIGNATURE_CHARS = 60
_MAX_FORM_BLOCKS = 3
_SECTION_HEADINGS = frozenset(["h1", "h2", "h3"])

# Headings of comment and related-article sections in English, German, Spanish and French.
_COMMENTS_HEADING = re.compile(
    r"(?i)[\W\d]*+(?:(?:reader |user )?comments?|leave a (?:comment|reply)"
    r"|(?<=\d )(?:replies|responses)|kommentare?|comentarios?|commentaires?)[\W\d]*+"
)
_RELATED_HEADING = re.compile(
    r"(?i)(?:related (?:articles|posts|stories)"
    r"|ähnliche artikel|artículos relacionados|articles similaires)\W*+"
)


def remove_clutter(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop blocks in menus, ads, forms, comments and teasers, whether or not they are marked as such."""
    for step in (
        _remove_boilerplate,
        _remove_forms,
        _remove_trailing_sections,
        _remove_unmarked_threads,
    ):
        blocks = step(elements, blocks)
    return blocks


def _is_paragraph(block: Block) -> bool:
    non_link_chars = len(block.text) - block.link_chars
    return (
        non_link_chars > _MAX_SIGNATURE_CHARS and block.element.tag not in HEADING_TAGS
    )


def _find_paragraph_parents(blocks: list[Block]) -> set[Element]:
    return {
        b.element.parent for b in blocks if b.element.tag == "p" and _is_paragraph(b)
    }


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop elements marked as menus, ads, comments or similar, unless they wrap the article."""
    h1_counts = subtree_sums(
        elements, ((element, 1) for element in elements if element.tag == "h1")
    )
    landmark_counts = subtree_sums(
        elements,
        (
            (e, 1)
            for e in elements
            if e.tag == "main" or (e.tag == "article" and e in h1_counts)
        ),
    )
    wrappers = _find_article_wrappers(elements, blocks, h1_counts)
    paragraph_parents = _find_paragraph_parents(blocks)
    dropped = set()
    in_content = set()
    in_article = set()
    headings_only = set()
    for element in elements[1:]:
        parent, purpose = element.parent, element.purpose
        if purpose is ElementRole.CONTENT or parent in in_content:
            in_content.add(element)
        if parent in in_article or (parent.tag == "article" and parent in h1_counts):
            in_article.add(element)
        if parent in dropped:
            dropped.add(element)
        elif element in landmark_counts:
            continue
        elif element.tag == "article" and element in in_article:
            # An article nested in the main article is a comment or a teaser.
            dropped.add(element)
        elif purpose.is_furniture and element not in wrappers:
            dropped.add(element)
        elif parent in headings_only:
            headings_only.add(element)
        elif purpose is ElementRole.HEADER:
            # An article header mixes the title with dates and bylines, so keep only its headings.
            has_sibling_prose = (
                parent in paragraph_parents and parent is not elements[0]
            )
            is_article_header = element in in_content or (
                has_sibling_prose and h1_counts[parent] == h1_counts[element]
            )
            (headings_only if is_article_header else dropped).add(element)
    dropped.update(
        element for element in headings_only if element.tag not in HEADING_TAGS
    )
    return [block for block in blocks if block.element not in dropped]


def _find_article_wrappers(
    elements: list[Element], blocks: list[Block], h1_counts: Counter
) -> set[Element]:
    """Find elements that wrap the article even though they may be marked as boilerplate.

    An element qualifies if it contains an ``h1`` and most of the page's text. A ``FRAME`` also
    qualifies if it has the ``h1`` and more prose than is found outside all boilerplate. If there
    is no prose outside, an ``h2`` alongside nested boilerplate such as a menu is sufficient.
    """
    char_counts = subtree_sums(
        elements, ((block.element, len(block.text)) for block in blocks)
    )
    wrappers = {
        element
        for element in h1_counts
        if 2 * char_counts[element] > char_counts[elements[0]]
    }
    scope_of = {elements[0]: elements[0]}
    for element in elements[1:]:
        scope_of[element] = (
            element if element.purpose.is_furniture else scope_of[element.parent]
        )
    with_boilerplate = {
        scope_of[e.parent] for e in elements[1:] if e.purpose.is_furniture
    }
    with_h1, with_h2 = (
        {scope_of[e] for e in char_counts if e.tag == tag} for tag in ("h1", "h2")
    )
    prose_chars: Counter = Counter()
    for block in filter(_is_paragraph, blocks):
        prose_chars[scope_of[block.element]] += len(block.text)
    outside_chars = prose_chars[elements[0]]
    candidates = with_h1 if outside_chars else with_h1 | (with_h2 & with_boilerplate)
    if elements[0] not in with_h1:
        wrappers.update(
            e
            for e in candidates
            if e.purpose is ElementRole.FRAME and prose_chars[e] > outside_chars
        )
    return wrappers


def _remove_forms(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop small containers with a text input, such as newsletter signup forms."""
    containers = [
        e
        for e in elements[1:]
        if e.has_field and e.tag in ("div", "fieldset", "section")
    ]
    if not containers:
        return blocks
    block_counts = subtree_sums(elements, ((block.element, 1) for block in blocks))
    h1_counts = subtree_sums(
        elements, ((element, 1) for element in block_counts if element.tag == "h1")
    )
    max_blocks = min(_MAX_FORM_BLOCKS, len(blocks) - 1)
    dropped = {
        e
        for e in containers
        if block_counts[e] <= max_blocks
        and e not in h1_counts
        and e.purpose is not ElementRole.CONTENT
    }
    for element in elements[1:]:
        if element.parent in dropped:
            dropped.add(element)
    return [block for block in blocks if block.element not in dropped]


def _remove_trailing_sections(
    elements: list[Element], blocks: list[Block]
) -> list[Block]:
    """Drop comment and related-article headings, along with the comments that follow them.

    A comment section starts after the article's first paragraph and extends to the end of its
    container. A section followed by a regular section of the same heading level is treated as
    part of the article, regardless of its heading text.
    """
    comment_starts: dict[Element, list[int]] = {}
    dropped_headings, seen_paragraph = set(), False
    for i, block in enumerate(blocks):
        tag = block.element.tag
        parent = block.element.parent
        if tag not in HEADING_TAGS:
            seen_paragraph = seen_paragraph or _is_paragraph(block)
        elif tag == "h1":
            comment_starts, seen_paragraph = {}, False
        elif _COMMENTS_HEADING.fullmatch(block.text) and seen_paragraph:
            comment_starts.setdefault(parent, []).append(i)
        elif _COMMENTS_HEADING.fullmatch(block.text) or _RELATED_HEADING.fullmatch(
            block.text
        ):
            dropped_headings.add(i)
        elif (
            parent in comment_starts
            and tag <= blocks[comment_starts[parent][0]].element.tag
        ):
            del comment_starts[parent]
    if not (comment_starts or dropped_headings):
        return blocks
    cutoffs: dict[Element | None, int] = {None: len(blocks)}
    for element in elements:
        cutoffs[element] = min(
            [cutoffs[element.parent], *comment_starts.get(element, ())]
        )
    return [
        b
        for i, b in enumerate(blocks)
        if i < cutoffs[b.element] and i not in dropped_headings
    ]


def _remove_unmarked_threads(
    elements: list[Element], blocks: list[Block]
) -> list[Block]:
    """Drop unmarked comment threads and teaser lists.

    These are groups of similar siblings, separate from the prose, that start with a name or link.
    """
    first, last = block_ranges(elements, blocks)
    paragraph_parents = _find_paragraph_parents(blocks)
    entry_groups = defaultdict(list)
    for element in (element for element in reversed(elements[1:]) if element in first):
        parent = element.parent
        first_block = blocks[first[element]]
        has_byline = (
            len(first_block.text) <= _MAX_SIGNATURE_CHARS
            and first_block.text[-1] not in ".!?"
        )
        is_comment = has_byline and first_block.element.tag not in _SECTION_HEADINGS
        is_teaser = element.tag == "article" and first_block.link_chars >= len(
            first_block.text
        )
        if (is_comment and element.tag != "tr") or is_teaser:
            if last[element] > first[element] and paragraph_parents.isdisjoint(
                [parent, parent.parent]
            ):
                entry_groups[parent, element.tag, element.classes].append(element)

    headings = {
        i: element.tag for element, i in first.items() if element.tag in HEADING_TAGS
    }
    h1_indices = (i for i, tag in headings.items() if tag == "h1")
    title_idx = max(h1_indices, default=min(headings, default=len(blocks)))
    thread_ranges = [
        (first[thread], last[thread])
        for (thread, _, _), entries in entry_groups.items()
        if len(entries) > 1
        and first[thread] > title_idx + 1
        and thread.purpose is not ElementRole.CONTENT
    ]
    content_blocks, start = [], 0
    for thread_start, thread_end in sorted(thread_ranges):
        content_blocks += blocks[start:thread_start]
        start = max(start, thread_end + 1)
    return content_blocks + blocks[start:]

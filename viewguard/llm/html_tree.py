"""A lenient HTML parser that builds a tree of block elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum, auto
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
_NON_PROSE_TAGS = frozenset(
    """audio button canvas datalist iframe label noscript object script select style svg template
    textarea title video""".split()
)
_TEXT_INPUT_TYPES = frozenset("email password search tel text url".split())
# Start tag -> (open tags it implicitly closes, scope tags that prevent this if opened in between).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Tags, ARIA roles and class or ID tokens used to classify an element.
_CONTENT_NAMES = frozenset("article body content entry main post story text".split())
_HEADER_NAMES = frozenset("header masthead".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner
    breadcrumb breadcrumbs byline comment commentlist comments complementary consent contentinfo
    cookie cookies copyright dialog disclaimer disqus foot footer form gdpr legal login menu menubar
    modal nav navbar navigation newsletter notice notification overlay pager pagination popup promo
    rail recommended related replies reply respond responses search share sharing side sidebar
    signup social sponsor sponsored subscribe tags toolbar topbar widget
    anzeige kommentar kommentare werbung
    anuncio comentario comentarios publicidad
    commentaire commentaires publicite""".split()
)
_WRAPPER_NAMES = frozenset("form layout wrap wrapper".split())
# Position and layout affixes joined to a name without a separator, as in sitefooter or adbox.
_AFFIXES = re.compile(
    r"^(?:bottom|left|main|page|reader|right|site|top|user)"
    r"|(?:area|banner|bar|block|box|container|form|list|section|slot|thread|unit|wrap|wrapper)$"
)
# Class names like these describe a state or a topic, not the element.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with|without)[-_]\S*"
    r"|\S*[-_](?:closed|disabled|enabled|free|open)(?!\S))"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Tokens with letters after digits, as in css-1ad9x, are auto-generated and carry no meaning.
_GENERATED_PART = re.compile(r"(?<![^\W_])[A-Za-z]*+\d++[A-Za-z][^\W_]*+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class ElementRole(Enum):
    """An element's role, inferred from its tag and attributes.

    ``FURNITURE`` is boilerplate. A ``FRAME`` is boilerplate that may also wrap an entire page,
    such as a form.
    """

    UNKNOWN = auto()
    CONTENT = auto()
    HEADER = auto()
    FURNITURE = auto()
    FRAME = auto()

    @property
    def is_furniture(self) -> bool:
        return self is ElementRole.FURNITURE or self is ElementRole.FRAME


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. An ARIA role of ``main`` or ``article`` overrides its tag."""

    tag: str
    parent: Element | None
    purpose: ElementRole = ElementRole.UNKNOWN
    classes: str = ""
    has_field: bool = False


class Block(NamedTuple):
    """Contiguous text directly inside an element, with the number of characters inside links."""

    element: Element
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into its elements (root first) and text blocks, both in document order.

    Character references are decoded and whitespace is collapsed. A single ``<br>`` becomes a space,
    and two in a row end the block. Text in hidden elements, controls, scripts and inline
    boilerplate is skipped.
    """
    parser = _TreeBuilder()
    parser.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


def subtree_sums(
    elements: list[Element], values: Iterable[tuple[Element, int]]
) -> Counter:
    """Sum ``values`` over each element's subtree, omitting subtrees that have no values."""
    sums: Counter = Counter()
    for element, value in values:
        sums[element] += value
    for element in reversed(elements[1:]):
        if element in sums:
            sums[element.parent] += sums[element]
    return sums


def block_ranges(
    elements: list[Element], blocks: list[Block]
) -> tuple[dict[Element, int], dict[Element, int]]:
    """Return the first and last block indices for each element whose subtree contains text."""
    first, last = {}, {}
    for i, block in enumerate(blocks):
        first.setdefault(block.element, i)
        last[block.element] = i
    for element in (element for element in reversed(elements[1:]) if element in first):
        first[element.parent] = min(
            first[element], first.get(element.parent, len(blocks))
        )
        last[element.parent] = max(last[element], last.get(element.parent, 0))
    return first, last


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    block_depth: int
    muted: bool
    in_link: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", None)]
        self.blocks: list[Block] = []
        self._stack = [_OpenTag("body", self.elements[0], 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._in_control():
            self.end_block()
            self._close_implied(tag)
        elif tag == "br" and not self._stack[-1].muted:
            if self._after_break:
                self.end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag in ("input", "textarea") and not self._stack[-1].muted:
            self._note_field(dict(attrs).get("type") or "text")
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        purpose = _classify_element(tag, attributes)
        _, element, block_depth, skip_text, in_link = self._stack[-1]
        skip_text = skip_text or tag in _NON_PROSE_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS:
            role = attributes.get("role")
            effective_tag = role if role in ("article", "main") else tag
            element = Element(
                effective_tag, element, purpose, attributes.get("class", "")
            )
            block_depth = len(self._stack)
            self.elements.append(element)
        else:
            # In syntax-highlighted code, a "comment" is content rather than boilerplate.
            skip_text = skip_text or (
                purpose.is_furniture and not self._innermost(("code", "pre"))
            )
            in_link = in_link or (tag == "a" and "href" in attributes)
        self._depths[tag].append(len(self._stack))
        self._stack.append(_OpenTag(tag, element, block_depth, skip_text, in_link))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._in_control():
            self.end_block()
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        # A misnested inline end tag does not close block elements opened after its start tag.
        if (
            tag in _BLOCK_TAGS
            or depth > self._stack[-1].block_depth
            or self._stack[depth].muted
        ):
            self._close(depth)

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not current.muted:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if current.in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class rejects unknown sections."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush any buffered text as a block."""
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(self._stack[-1].element, text, self._link_chars))
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _note_field(self, input_type: str) -> None:
        """Flag the container of a text input as a form, even if it is not marked as one."""
        if input_type.lower() in _TEXT_INPUT_TYPES:
            self._stack[-1].element.has_field = True

    def _in_control(self) -> bool:
        return self._stack[-1].muted and self._innermost(_NON_PROSE_TAGS) > 0

    def _innermost(self, tags) -> int:
        """Return the stack depth of the innermost open tag in ``tags``, or 0 if none is open."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close_implied(self, tag: str) -> None:
        current = self._stack[-1]
        if current.element.tag == "p" or (
            current.element.tag in HEADING_TAGS and tag != "div"
        ):
            self._close(current.block_depth)
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close(close_depth)

    def _close(self, depth: int) -> None:
        while depth and len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or (
            "style" in attributes
            and _INVISIBLE_STYLE.search(attributes["style"]) is not None
        )
    )


def _classify_element(tag: str, attributes: dict[str, str]) -> ElementRole:
    if tag == "main":
        return ElementRole.CONTENT
    tokens = {tag, *_extract_attribute_tokens(tag, attributes)} if attributes else {tag}
    if "-" in tag and _WRAPPER_NAMES.isdisjoint(tag_parts := tag.split("-")):
        tokens.update(tag_parts)
    if not tokens.isdisjoint(_BOILERPLATE_NAMES):
        is_frame = tag in ("div", "form") and not tokens.isdisjoint(_WRAPPER_NAMES)
        return ElementRole.FRAME if is_frame else ElementRole.FURNITURE
    if not tokens.isdisjoint(_HEADER_NAMES):
        return ElementRole.HEADER
    return (
        ElementRole.UNKNOWN
        if tokens.isdisjoint(_CONTENT_NAMES)
        else ElementRole.CONTENT
    )


def _extract_attribute_tokens(tag: str, attributes: dict[str, str]) -> set[str]:
    tokens = {
        attributes.get("role", ""),
        *_tokenize_labels(attributes.get("class", "")),
    }
    if any(name.startswith("data-ad-") for name in attributes):
        tokens.add("ad")
    # Skip the ID and label of headings and inline elements, as they usually just repeat the text.
    if tag in _BLOCK_TAGS and tag not in HEADING_TAGS:
        tokens.update(
            attributes.get(name, "").lower() for name in ("aria-label", "itemprop")
        )
        element_id = attributes.get("id", "")
        if tag != "section" or not _is_slug(element_id):
            tokens.update(_tokenize_labels(element_id))
    return tokens


def _tokenize_labels(labels: str) -> list[str]:
    cleaned = (
        _GENERATED_PART.sub("", _DESCRIPTIVE_CLASS.sub("", labels)) if labels else ""
    )
    tokens = [token.lower() for token in _NAME_PART.findall(cleaned)]
    return tokens + [_AFFIXES.sub("", token) for token in tokens]


def _is_slug(element_id: str) -> bool:
    """Return whether an ID contains tokens unrelated to layout, as in ``side-effects``."""
    stems = (
        _AFFIXES.sub("", token.lower()) for token in _NAME_PART.findall(element_id)
    )
    return any(
        stem and stem not in _BOILERPLATE_NAMES | _CONTENT_NAMES for stem in stems
    )

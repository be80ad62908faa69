"""Parse HTML into text blocks, each with its tag path from the root."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags grouped by their role in text layout.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset("blockquote p pre".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_CONTAINERS = frozenset(
    "address article body caption center dd details div dl dt fieldset figcaption figure form header hgroup html "
    "legend li main ol section summary table tbody td tfoot th thead tr ul".split()
)
_BLOCKS = PARAGRAPHS | _BOILERPLATE_TAGS | _CONTAINERS
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Keywords in a class, id or role that indicate boilerplate such as menus, notices, ads and comments.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# In names such as "layout-with-sidebar" or "tag-ads", the suffix describes nearby content, not the element itself.
_QUALIFIER = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A decimal character reference too long to be a valid code point, which Python would fail to convert.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class TagPath:
    """A path of block elements from the root. Similar elements share a path, and ``n_elements`` counts them."""

    parent: TagPath | None
    tag: str
    n_elements: int = 0


@dataclass(frozen=True)
class Block:
    path: TagPath
    text: str
    link_chars: int


@dataclass(eq=False)
class _Element:
    """A parsed element. ``holder`` is its nearest block ancestor, and ``labels`` are its class, id and role."""

    tag: str
    depth: int = 0
    holder: _Element | None = None
    labels: str = ""
    child_tags: set[str] = field(default_factory=set)
    unread: bool = False
    in_link: bool = False
    in_article: bool = False
    holds_headline: bool = False
    is_furniture: bool = False
    in_header: bool = False

    @property
    def block(self) -> _Element:
        return self if self.tag in _BLOCKS else self.holder


class _BlockParser(HTMLParser):
    """A linear-time parser that tracks open elements and tolerates unclosed or unmatched tags."""

    def __init__(self):
        super().__init__()
        root = _Element("html")
        self.elements = [root]
        self.texts: list[tuple[_Element, str, int]] = []
        self._open = [root]
        self._open_by_tag: dict[str, list[_Element]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCKS or tag in ("br", "hr"):
            self.end_block()
        if tag in _VOID_TAGS:
            return
        if tag in _BLOCKS:
            tags_to_close = {
                "p",
                *_IMPLIED_END_TAGS.get(tag, "").split(),
                *(HEADINGS if tag in PARAGRAPHS else ()),
            }
            while (
                self._open[-1].block.tag in tags_to_close
                and self._open[-1].tag not in _SKIPPED_TAGS
            ):
                self._close(self._open[-1].block)
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        hidden = "hidden" in attributes or _HIDING_STYLE.search(
            attributes.get("style", "")
        )
        element = _Element(tag, len(self._open), parent.block)
        element.unread = parent.unread or tag in _SKIPPED_TAGS or bool(hidden)
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.in_article = parent.in_article or tag in ("article", "main")
        if tag in _BLOCKS:
            element.labels = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            ).strip()
            element.holder.child_tags.add(tag)
            self.elements.append(element)
        self._open.append(element)
        self._open_by_tag[tag].append(element)

    def handle_endtag(self, tag):
        if not self._open_by_tag[tag]:
            return
        element = self._open_by_tag[tag][-1]
        spans_blocks = element.depth <= self._open[-1].block.depth
        if spans_blocks and (tag in _BLOCKS or element.unread or tag == "a"):
            self.end_block()
            self._close(element)
        elif not spans_blocks:
            self._close(element)

    def handle_data(self, data):
        if not self._open[-1].unread:
            self._parts.append(data)
            self._link_chars += len(data.strip()) * self._open[-1].in_link

    def parse_marked_section(self, i, report=True):
        """Parse ``<![...>`` as a comment, as browsers do; the standard parser raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self):
        if text := " ".join("".join(self._parts).split()):
            self.texts.append(
                (self._open[-1].block, text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def _close(self, element: _Element):
        while len(self._open) > element.depth:
            self._open_by_tag[self._open.pop().tag].pop()


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Flag boilerplate and header elements in place.

    Forms and elements with names such as ``sidebar-page`` can wrap a whole page, so they are not flagged when
    they contain the headline.
    """
    for element in reversed(elements[1:]):
        element.holds_headline |= element.tag in ("h1", "main", "body")
        element.holder.holds_headline |= element.holds_headline
    for element in elements[1:]:
        tokens = {
            part.lower()
            for part in _NAME_PART.findall(_QUALIFIER.sub("", element.labels))
        }
        has_hint = element.tag == "form" or not tokens.isdisjoint(_BOILERPLATE_WORDS)
        element.is_furniture = (
            element.holder.is_furniture
            or element.tag in _BOILERPLATE_TAGS
            or (has_hint and not element.holds_headline)
        )
        element.in_header = element.holder.in_header or element.tag == "header"
        element.in_header |= "header" in tokens and not element.holds_headline


def _build_tag_paths(elements: list[_Element]) -> dict[_Element, TagPath]:
    """Map elements to tag paths, distinguishing containers by their labels or, if unlabelled, their child block tags."""
    paths = {elements[0]: TagPath(None, "html", 1)}
    paths_by_key = {}
    for element in elements[1:]:
        parent = paths[element.holder]
        signature = (
            None
            if element.tag in PARAGRAPHS
            else element.labels or frozenset(element.child_tags)
        )
        paths[element] = paths_by_key.setdefault(
            (parent, element.tag, signature), TagPath(parent, element.tag)
        )
        paths[element].n_elements += 1
    return paths


def read_blocks(html: str) -> tuple[list[Block], list[TagPath]]:
    """Return the text blocks in document order and all tag paths, with parents before children.

    Scripts, styles, controls, hidden elements and anything the markup identifies as boilerplate are excluded.
    Within a header, only headings inside an article are kept.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_block()
    _mark_boilerplate(parser.elements)
    paths = _build_tag_paths(parser.elements)
    blocks = [
        Block(paths[element], text, link_chars)
        for element, text, link_chars in parser.texts
        if not element.is_furniture
        and (not element.in_header or (element.in_article and element.tag in HEADINGS))
    ]
    return blocks, list(dict.fromkeys(paths.values()))

"""A lenient HTML parser that extracts block elements and the text between their tags."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

_MARKUP = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
           | !--.*?(?:-->|\Z) | [!?][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_SEPARATOR = re.compile(r"\d{0,9}(?:[-_]+|$)|(?<=[a-z])(?=[A-Z][a-z])")
_SERIAL_NUMBER = re.compile(r"\d{3,}|(?<=[-_])\d+")
# Modifier classes such as "has-sidebar", "tag-cookies" and "ad-free" do not identify the element.
_QUALIFIER = re.compile(
    r"^(?:has|with|no|tag|category)-|-(?:open|closed|free|enabled|disabled)$|^content-sidebar-"
)
_NUMBER = re.compile(r"\d+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML tags grouped by purpose: non-readable content, raw text, paragraphs, prose structure,
# boilerplate and page layout.
_SKIPPED_TAGS = frozenset(
    "script style title noscript template iframe svg canvas object audio video select textarea "
    "button".split()
)
_RAW_TEXT_TAGS = frozenset("script style title textarea iframe noscript".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = HEADING_TAGS | {"p"}
PROSE_TAGS = _PARAGRAPH_TAGS | frozenset(
    "ul ol li dl dt dd blockquote pre figure figcaption table caption thead tbody tfoot tr hgroup "
    "details summary address".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset("div section article main td th center fieldset".split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps elements whose end tag may be omitted to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
} | dict.fromkeys(_PARAGRAPH_TAGS, _BLOCK_TAGS)

# Keywords in a class, id or ARIA role that indicate ads, comments and other boilerplate.
_ADVERT_NAMES = frozenset(
    "ad ads adbox adslot adsbygoogle advert adverts advertisement sponsor sponsored promo".split()
)
_COMMENT_NAMES = frozenset(
    "comment comments commentlist reply replies respond responses discussion feedback".split()
)
_BOILERPLATE_NAMES = (_ADVERT_NAMES | _COMMENT_NAMES).union("""
    nav navbar navigation topnav subnav menu menubar submenu breadcrumb breadcrumbs
    pagination pager toolbar topbar search
    header masthead banner footer foot contentinfo copyright colophon disclaimer
    sidebar side aside complementary widget related recommended popular trending tags
    notice cookie cookies consent gdpr alert popup modal dialog newsletter subscribe signup login
    share sharing social
    """.split())
# Markers for boilerplate that can appear inline, and for elements that can wrap a whole article.
_INLINE_BOILERPLATE_NAMES = _ADVERT_NAMES | {"hidden", "share", "sharing"}
_WRAPPER_NAMES = frozenset({"form", "widget"})


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. Its ``role`` is a hash of its DOM path.

    ``slot`` is the nearest ancestor (or self) that is a layout container rather than prose markup.
    Character and link counts include all descendants, but ``unmarked_chars`` and ``has_heading``
    exclude those marked as boilerplate.
    """

    tag: str
    name: str
    hints: frozenset[str]
    parent: "Element | None"
    place: int
    first_child: str = ""
    prose_chars: int = 0
    link_chars: int = 0
    links: int = 0
    unmarked_chars: int = 0
    has_heading: bool = False
    has_article: bool = False
    furniture: bool = False
    role: int = 0
    slot: "Element | None" = None

    @property
    def is_article(self) -> bool:
        return self.tag in ("article", "main")


class TextBlock(NamedTuple):
    """The text between two block tags, with its count of non-link characters."""

    content: str
    prose_chars: int
    element: Element
    place: int

    @property
    def token(self) -> int:
        """A content hash seeded by role, so the same text hashes differently in another role."""
        return _hash(self.content, self.element.role)

    @property
    def opening(self) -> int | None:
        """A hash of the first word with numbers normalized, or None if it cannot be a label."""
        element = self.element
        if (
            element.tag in PROSE_TAGS
            and element.tag not in HEADING_TAGS
            and not element.name
        ):
            return None
        return _hash(
            _NUMBER.sub("0", self.content.partition(" ")[0]) + " ", element.role
        )


class Page(NamedTuple):
    """Elements and text blocks, each in document order. The first element is the body."""

    elements: list[Element]
    texts: list[TextBlock]


def parse_page(html: str) -> Page:
    """Parse any string as HTML in linear time, tolerating missing and unmatched end tags."""
    builder = _PageBuilder()
    skipper = _ElementSkipper(html)
    pos = 0
    while markup := _MARKUP.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        pos, (slash, tag, attributes) = markup.end(), markup.groups("")
        tag = tag.lower()
        if tag == "br":
            builder.break_line()
        elif slash or tag == "hr":
            builder.close(tag)
        elif tag and tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            name, hints = (
                _parse_attributes(attributes) if attributes else ("", frozenset())
            )
            # Custom elements such as <cookie-banner> are identified as boilerplate by tag name.
            is_custom = "-" in tag and not _BOILERPLATE_NAMES.isdisjoint(tag.split("-"))
            if tag in _BLOCK_TAGS or not (
                tag in _SKIPPED_TAGS or hints & _INLINE_BOILERPLATE_NAMES or is_custom
            ):
                builder.open(tag, name, hints)
            elif not _is_self_closing(attributes):
                pos = skipper.end_of(tag, pos)
    builder.add_text(html[pos:])
    builder.end_text()
    _assign_roles(builder.page.elements)
    return builder.page


class _ElementSkipper:
    """Finds where skipped elements end. Failed searches are cached per tag to avoid rescanning."""

    def __init__(self, html: str):
        self._html = html
        self._unbalanced = set(_RAW_TEXT_TAGS)
        self._unclosed: set[str] = set()

    def end_of(self, tag: str, pos: int) -> int:
        """Return the offset after the matching end tag, falling back to the first end tag."""
        if tag not in self._unbalanced:
            depth = 1
            tag_pattern = re.compile(rf"(?i)<(/?){re.escape(tag)}(?=[\s/>])([^<>]*+)>")
            for match in tag_pattern.finditer(self._html, pos):
                depth += -1 if match[1] else not _is_self_closing(match[2])
                if not depth:
                    return match.end()
            self._unbalanced.add(tag)
        if tag not in self._unclosed:
            if end_tag := re.compile(rf"(?i)</{re.escape(tag)}\s*>").search(
                self._html, pos
            ):
                return end_tag.end()
            self._unclosed.add(tag)
        return len(self._html) if tag in ("script", "style", "title") else pos


def _is_self_closing(attributes: str) -> bool:
    """Check for a trailing slash that is not part of an unquoted value such as ``href=/a/``."""
    if not attributes.endswith("/"):
        return False
    last_attribute = attributes.rsplit(maxsplit=1)[-1]
    return "=" not in last_attribute or last_attribute[-2] in "\"'"


class _PageBuilder:
    """Builds a ``Page`` from a stream of tags and text."""

    def __init__(self) -> None:
        self.page = Page([Element("body", "", frozenset(), None, 0)], [])
        self._current = self.page.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._line_is_empty = True
        self._in_link = False
        self._link_chars = 0

    def add_text(self, raw: str) -> None:
        if raw:
            self._pieces.append(_decode_entities(raw))
            self._line_is_empty &= raw.isspace()
            self._link_chars += len(self._pieces[-1].strip()) if self._in_link else 0

    def break_line(self) -> None:
        """Treat a single line break as whitespace, and end the text block on an empty line."""
        if self._line_is_empty:
            self.end_text()
        self._pieces.append(" ")
        self._line_is_empty = True

    def end_text(self) -> None:
        if content := " ".join("".join(self._pieces).split()):
            prose_chars = max(len(content) - self._link_chars, 0)
            self.page.texts.append(
                TextBlock(content, prose_chars, self._current, self._place())
            )
            self._current.prose_chars += prose_chars
            self._current.link_chars += self._link_chars
        self._pieces, self._link_chars = [], 0

    def open(self, tag: str, name: str, hints: frozenset[str]) -> None:
        if tag == "a":
            self._in_link = "href" in hints
            self._current.links += self._in_link
        elif tag in _BLOCK_TAGS:
            self.end_text()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.tag, ()):
                self._leave()
            self._current = Element(tag, name, hints, self._current, self._place())
            self.page.elements.append(self._current)
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS or tag == "hr":
            self.end_text()
            depth = self._open[tag]
            while depth and self._open[tag] == depth:
                self._leave()

    def _leave(self) -> None:
        self._open[self._current.tag] -= 1
        self._current, self._in_link = self._current.parent, False

    def _place(self) -> int:
        return len(self.page.elements) + len(self.page.texts)


def _decode_entities(raw: str) -> str:
    try:
        return unescape(raw)
    except ValueError:
        # A character reference with thousands of digits exceeds the ``int`` conversion limit and
        # is not a valid code point anyway.
        return unescape(re.sub(r"&#\d{100,};?", "�", raw))


def _parse_attributes(attributes: str) -> tuple[str, frozenset[str]]:
    """Return an element's name (first class or id, without serial numbers) and its hints."""
    values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}".split()
    semantic_names = (name for name in names if not _QUALIFIER.search(name))
    hints = {
        part.lower() for name in semantic_names for part in _NAME_SEPARATOR.split(name)
    }
    hints = hints & _BOILERPLATE_NAMES | values.keys() & {"href", "hidden"}
    if _HIDDEN_STYLE.search(values.get("style", "")):
        hints.add("hidden")
    return _SERIAL_NUMBER.sub("", names[0]) if names else "", frozenset(hints)


def _assign_roles(elements: list[Element]) -> None:
    body = elements[0].slot = elements[0]
    for element in elements:
        element.unmarked_chars = element.prose_chars
    for element in reversed(elements[1:]):
        parent = element.parent
        element.has_article |= element.tag == "h1" or element.is_article
        parent.has_article |= element.has_article
        parent.first_child = element.tag
        parent.prose_chars += element.prose_chars
        parent.link_chars += element.link_chars
        parent.links += element.links
        if not _boilerplate_markers(element):
            parent.unmarked_chars += element.unmarked_chars
            parent.has_heading |= element.has_heading or element.tag in HEADING_TAGS
    for element in elements[1:]:
        # Distinguish unnamed or identically named containers by the tag of their first child.
        child_tag = "" if element.tag in PROSE_TAGS else element.first_child
        element.role = _hash(
            f"{element.tag} {element.name} {child_tag}", element.parent.role
        )
        element.furniture = element.parent.furniture or _is_boilerplate(element, body)
    sibling_counts = Counter((element.parent, element.role) for element in elements)
    for element in elements[1:]:
        is_repeated_leaf = (
            not element.first_child and sibling_counts[element.parent, element.role] > 1
        )
        element.slot = (
            element.parent.slot
            if element.tag in PROSE_TAGS or is_repeated_leaf
            else element
        )


def _boilerplate_markers(element: Element) -> frozenset[str]:
    """Return the tag name and attribute hints that mark an element as boilerplate."""
    if element.tag == "main":
        return frozenset()
    return element.hints - {"href"} | _BOILERPLATE_TAGS & {element.tag}


def _is_boilerplate(element: Element, body: Element) -> bool:
    """Return whether the markup alone identifies an element as boilerplate."""
    if not (markers := _boilerplate_markers(element)):
        return False
    if markers == {"header"} and element.parent is not body and element.links <= 1:
        # Keep article and section headers, which contain a heading.
        return not (
            element.has_article or HEADING_TAGS & {element.tag, element.first_child}
        )
    if element.tag in _BOILERPLATE_TAGS - {"form"} or markers & {
        "hidden",
        *_COMMENT_NAMES,
    }:
        return True
    # Some sites wrap the whole page in a form, or in a container named after its sidebar.
    if element.has_article and 2 * element.prose_chars > body.prose_chars:
        return False
    is_candidate = (
        element.has_article or element.has_heading and markers <= _WRAPPER_NAMES
    )
    no_other_article = not body.has_heading and (
        element.has_article or not body.has_article
    )
    return not (
        is_candidate
        and no_other_article
        and element.unmarked_chars > 5 * body.unmarked_chars
    )


def _hash(text: str, seed: int) -> int:
    return xxh64_intdigest(text.encode(), seed) >> 1

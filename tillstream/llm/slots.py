"""Extract article content from a page's template slots (its variable regions).

The main slot is the one with the most non-template prose across the site. The article consists of
that slot, its headline and any continuation siblings, excluding embedded boilerplate: link lists,
captioned containers, rotating ads, and repeated records such as comments or teasers.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from tillstream.llm.markup import HEADING_TAGS, PROSE_TAGS, Element, Page, TextBlock

# Score multiplier favouring slots marked as articles and slots that are not repeated records.
_PREFERENCE = 3
# A slot below this fraction of the main slot's mean prose length is a separate page field.
_PART_SHARE = 0.2
# Length limit for a label, such as an author and date line or a teaser link.
_LABEL_CHARS = 100
# An element is boilerplate (ads or notices) if at least this fraction of its text blocks recur.
_BOILERPLATE_SHARE = 0.9


class TemplateMatch(NamedTuple):
    """Template statistics for a token that appears on a page in the expected order.

    Holds the ``node`` of the token's class, whether the class ``repeats`` within a page, its slot's
    mean non-template ``prose`` length, and the fraction of its text blocks ``recurring`` site-wide.
    """

    node: int
    repeats: bool
    prose: float
    recurring: float


def extract_article_texts(
    page: Page, matches: Mapping[int, TemplateMatch]
) -> list[TextBlock]:
    """Return article text blocks in document order. ``matches`` is empty without a template."""
    content_blocks = [text for text in page.texts if not text.element.furniture]
    if not any(
        text.prose_chars for text in content_blocks if text.token not in matches
    ):
        # A site made up of duplicate pages has no slots, so ignore the template.
        matches = {}
    return _Slots(page, content_blocks, matches).article()


class _Slots:
    """The template slots of a single page and the text blocks that fill them."""

    def __init__(
        self,
        page: Page,
        content_blocks: list[TextBlock],
        matches: Mapping[int, TemplateMatch],
    ):
        self._elements = page.elements
        self._matched = matches
        self._values = [text for text in content_blocks if text.token not in matches]
        self._captioned = {
            text.element.slot for text in content_blocks if text.token in matches
        }
        self._alike = Counter(
            (element.parent, element.role) for element in page.elements
        )
        self._prose: Counter[Element] = Counter()
        for text in self._values:
            self._prose[text.element.slot] += text.prose_chars
        self._first: dict[Element, TextBlock] = {}
        for text in content_blocks:
            element = text.element
            while element and element not in self._first:
                self._first[element], element = text, element.parent

        self._main = self._weightiest()
        self._spine = set(_self_and_ancestors(self._main))
        main_blocks = [
            text for text in self._values if text.element.slot.role == self._main.role
        ]
        self._body = [
            text for text in main_blocks if text.element.tag not in HEADING_TAGS
        ]
        longest = max(self._body, key=lambda text: text.prose_chars, default=None)
        self._is_original = bool(longest) and self._recurring(longest.element) < 0.5

    def article(self) -> list[TextBlock]:
        root = self._root()
        headline = self._headline(root)
        shares_container = bool(
            headline
        ) and headline.element.slot is _parent_container(root)
        continuations = {
            e for e in self._elements if self._continues(e, root, shares_container)
        }
        selected = self._values_in({root} | continuations - self._captioned)
        if headline and selected and headline.place < selected[0].place:
            # When the headline and body share a container, the text between them is the lead.
            lead = self._values_in({root.parent}) if shares_container else [headline]
            selected = [
                t for t in lead if headline.place <= t.place < selected[0].place
            ] + selected
        return selected

    def _weightiest(self) -> Element:
        h1_indices = [
            i for i, text in enumerate(self._values) if text.element.tag == "h1"
        ]
        h1_roles = {
            text.element.slot.role
            for i in h1_indices
            for text in self._values[i : i + 2]
        }

        def score_slot(slot: Element) -> float:
            is_article = slot.is_article or slot.role in h1_roles
            match = self._matched.get(slot.role)
            is_repeated = match.repeats if match else self._is_record(slot)
            return (4 * self._usual(slot) + self._prose[slot]) * _PREFERENCE ** (
                is_article - is_repeated
            )

        return max(
            (e for e in self._elements if e.slot is e and not e.furniture),
            key=score_slot,
        )

    def _root(self) -> Element:
        """Return the main slot, its enclosing ``article``, or the container it is a section of."""
        main = self._main
        container = _parent_container(self._main)
        match = self._matched.get(self._main.role)
        is_section = main.tag == "section" or match and match.repeats
        has_intro = any(
            t.element.tag == "p" and t.element.parent is container for t in self._values
        )
        fallback = container if is_section and has_intro else main
        return next(
            (
                element
                for element in _self_and_ancestors(main)
                if element.tag == "article"
            ),
            fallback,
        )

    def _headline(self, root: Element) -> TextBlock | None:
        """Return the nearest preceding ``h1`` or container title, unless ``root`` has an ``h1``."""
        headings = [text for text in self._values if text.element.tag in HEADING_TAGS]
        subtree = self._within({root})
        if any(
            text.element.tag == "h1" and text.element in subtree for text in headings
        ):
            return None
        preceding = [text for text in headings if text.place < root.place]
        candidates = (
            t
            for t in reversed(preceding)
            if t.element.tag == "h1" or self._titles(t, root)
        )
        return next(candidates, None)

    def _titles(self, heading: TextBlock, root: Element) -> bool:
        """Return whether a heading starts the root's container, directly or in a small wrapper."""
        container = _parent_container(root)
        slot = heading.element.slot
        first_block = self._first.get(root)
        if heading is not self._first.get(container) or not first_block:
            return False
        is_standalone = (
            slot.prose_chars + slot.link_chars < len(heading.content) + _LABEL_CHARS
        )
        return (
            slot is container
            or is_standalone
            and slot.links <= 2
            and first_block.element.tag not in HEADING_TAGS
        )

    def _continues(self, element: Element, root: Element, under_headline: bool) -> bool:
        """Return whether an element is a sibling of ``root`` that continues the article."""
        if (
            element.parent is not root.parent
            or element.link_chars > element.prose_chars
        ):
            return False
        matches_root = (element.tag, element.name) == (root.tag, root.name)
        if matches_root and (
            root.name or under_headline or root.tag in ("section", "article")
        ):
            return element.first_child in (root.first_child, "p", "h1", "h2") and (
                element.role == root.role or not self._is_record(element)
            )
        has_enough_prose = self._usual(element) >= _PART_SHARE * self._usual(self._main)
        is_prose = element.first_child == "p" and not self._is_record(element)
        return under_headline and is_prose and has_enough_prose

    def _within(self, roots: set[Element]) -> set[Element]:
        subtree = set(roots)
        for element in self._elements:
            if element.parent in subtree:
                subtree.add(element)
        return subtree

    def _values_in(self, roots: set[Element]) -> list[TextBlock]:
        """Return non-template text under ``roots``, excluding boilerplate and its headings."""
        subtree = self._within(roots)
        excluded = self._within(
            {element for element in subtree - roots if self._is_inset(element)}
        )
        blocks = [text for text in self._values if text.element in subtree]
        selected = [text for text in blocks if text.element not in excluded]
        if (
            selected
            and self._trails(last := selected[-1].element)
            and last.tag in HEADING_TAGS
        ):
            if selected[-1] is not blocks[-1] or last.slot.role != self._main.role:
                selected.pop()
        return selected

    def _is_inset(self, element: Element) -> bool:
        first_block = self._first.get(element)
        if not first_block or first_block.element.tag == "h1" or element in self._spine:
            return False
        if element.role == self._main.role:
            return element.links > 1 and element.link_chars > 2 * element.prose_chars
        return (
            element in self._captioned
            or self._is_navigation(element)
            or self._is_field(element, first_block)
            or (self._trails(element) and self._is_record(element))
        )

    def _is_navigation(self, element: Element) -> bool:
        """Detect navigation by link density, allowing for headlines that are links."""
        if element.link_chars <= 2 * element.prose_chars:
            return False
        if element.links == 1:
            return element.slot is element and self._interrupts(element)
        if element.tag == "p":
            return self._trails(element) and element.prose_chars <= 3 * element.links
        return element.slot is element or element.tag in ("ul", "ol", "div", "td")

    def _is_field(self, element: Element, first_block: TextBlock) -> bool:
        """Return whether an element is a template field holding non-article content."""
        match = self._matched.get(element.role)
        is_container = element.slot is element
        in_body = element.slot.role == self._main.role
        if not match or not self._is_original or in_body and not element.name:
            return False
        label = self._matched.get(first_block.opening)
        if first_block.element.tag in HEADING_TAGS:
            return (
                is_container
                and bool(label)
                and not label.repeats
                and self._trails(element)
            )
        if first_block.element is element and (
            label or match.recurring >= _BOILERPLATE_SHARE
        ):
            return True
        # A small container present in every article comes from the template, not the author.
        parent_match = self._matched.get(element.parent.role)
        is_always_present = (
            is_container and bool(parent_match) and parent_match.node == match.node
        )
        among_paragraphs = (
            element.first_child == "p" and element.parent.slot is self._main
        )
        is_leaf = self._prose[element] == element.prose_chars
        is_small = is_leaf and match.prose < _PART_SHARE * self._usual(self._main)
        is_embedded = among_paragraphs or not element.first_child
        return (
            is_always_present and is_small and is_embedded and self._interrupts(element)
        )

    def _is_record(self, element: Element) -> bool:
        """Return whether an element is a repeated record that starts with a name or link."""
        first_block = self._first.get(element)
        match = self._matched.get(element.role)
        is_list_item = element.tag == "li" and element.first_child in ("p", "div")
        if not first_block or not (element.slot is element or is_list_item):
            return False
        owner = first_block.element
        is_separate = (
            owner is element
            or owner.tag not in PROSE_TAGS
            or owner.tag == "p"
            and owner.name
        )
        is_unique = owner is element or self._alike[owner.parent, owner.role] == 1
        is_label = not first_block.prose_chars or bool(is_separate) and is_unique
        has_body = (
            len(first_block.content) < _LABEL_CHARS
            and element.prose_chars > first_block.prose_chars
        )
        is_repeated = self._alike[element.parent, element.role] > 1 or bool(
            match and match.repeats
        )
        return is_label and has_body and is_repeated

    def _interrupts(self, element: Element) -> bool:
        """Return whether an element comes after the main slot's first paragraph."""
        return bool(self._body) and element.place > self._body[0].place

    def _trails(self, element: Element) -> bool:
        """Return whether the main slot has prose before an element and none after it."""
        return (
            self._interrupts(element)
            and self._first[element].place >= self._body[-1].place
        )

    def _usual(self, slot: Element) -> float:
        match = self._matched.get(slot.role)
        return match.prose if match else self._prose[slot]

    def _recurring(self, element: Element) -> float:
        match = self._matched.get(element.role)
        return match.recurring if match else 0.0


def _parent_container(element: Element) -> Element | None:
    """Return an element's parent, or ``None`` if the parent is the document root."""
    return element.parent if element.parent and element.parent.parent else None


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield an element and its ancestors, innermost first."""
    while element:
        yield element
        element = element.parent

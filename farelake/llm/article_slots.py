"""Select the slots of a wrapper that contain the article.

The wrapper provides cross-page signals that a single page cannot: constant text (part of the
template), repeated containers (lists of records), and where most of the text sits across the
site's pages, even if the current page's article is a single word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from farelake.llm.html_blocks import (
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    HEADING_TAGS,
    TEXT_TAGS,
    extract_semantic_words,
)
from farelake.llm.wrappers import GROUP, LINKS, Pattern

# Minimum number of pages on which a text must be identical to count as template text.
MIN_TEMPLATE_PAGES = 3
# Minimum size of a body candidate relative to the largest, with and without a headline.
LEAD_SHARE, PLAIN_SHARE = 0.125, 0.6


class SlotStats(NamedTuple):
    """Statistics for one slot, aggregated over the pages of one shape.

    The hash pairs are the (min, max) hashes of the slot's texts and of the pages' longest blocks.
    """

    shape: int
    slot: int
    pages: int
    chars: int
    text_hashes: tuple[int, int]
    page_hashes: tuple[int, int]


@dataclass(eq=False)
class _Slot:
    """A wrapper slot with its position and its ancestor patterns, outermost first."""

    place: int
    ancestors: tuple[Pattern, ...]
    is_links: bool
    evidence: list[SlotStats]

    @cached_property
    def tags(self) -> list[str]:
        return [pattern.tag for pattern in self.ancestors]

    @cached_property
    def weight(self) -> float:
        """Average characters per page, down-weighted for list records and zero for links."""
        avg_chars = sum(stats.chars for stats in self.evidence) / sum(
            s.pages for s in self.evidence
        )
        return 0 if self.is_links else avg_chars / 4 if self.is_in_record else avg_chars

    @cached_property
    def is_template(self) -> bool:
        """Whether the text is constant across pages that otherwise differ."""
        return (
            sum(stats.pages for stats in self.evidence) >= MIN_TEMPLATE_PAGES
            and len({value for stats in self.evidence for value in stats.text_hashes})
            == 1
            and len({value for stats in self.evidence for value in stats.page_hashes})
            > 1
            and not {"article", "h1"} <= set(self.tags)
        )

    @cached_property
    def is_in_record(self) -> bool:
        """Whether the slot is inside a repeated container, such as a comment or teaser."""
        exempt_tags = ("section", "table", "tr", "td", "th")
        return any(
            pattern.repeated and pattern.tag not in exempt_tags
            for pattern in self.container
        )

    @cached_property
    def marks(self) -> set[Pattern]:
        """The ancestors that are marked as boilerplate."""
        return set(filter(self._is_marked, self.ancestors))

    @cached_property
    def container(self) -> tuple[Pattern, ...]:
        """The path to the nearest ancestor that is neither a text element nor a group."""
        depth = len(self.ancestors)
        while self.tags[depth - 1] in TEXT_TAGS or self.tags[depth - 1] == GROUP:
            depth -= 1
        return self.ancestors[:depth]

    @cached_property
    def elements(self) -> tuple[Pattern, ...]:
        """The `container` path with group nodes removed."""
        return tuple(pattern for pattern in self.container if pattern.tag != GROUP)

    @cached_property
    def body(self) -> tuple:
        """The grouping key of the slot's text body: its container, or all same-class siblings."""
        *ancestors, element = self.elements
        return (*ancestors, element.label if element.names else element)

    def _is_marked(self, element: Pattern) -> bool:
        words = extract_semantic_words(element.names)
        is_header = "header" in (element.tag, *words) and "h1" not in self.tags
        has_keyword = not BOILERPLATE_WORDS.isdisjoint(words)
        return (
            element.tag in BOILERPLATE_TAGS
            or element.tag == "form"
            or is_header
            or has_keyword
        )


def find_article_slots(
    wrapper: Pattern, positions: dict[int, list[int]]
) -> dict[int, list[int]]:
    """Return each page shape's article slot indices, given its slots' `positions` in `wrapper`."""
    slots = [
        _Slot(pos, ancestors, pattern.label == LINKS, pattern.members)
        for pos, (ancestors, pattern) in enumerate(_walk(wrapper, ()))
    ]

    def get_article_indices(shape_positions: list[int]) -> list[int]:
        selected = {
            slot.place
            for slot in _select_article_slots(
                [slots[pos] for pos in sorted(set(shape_positions))]
            )
        }
        return [index for index, pos in enumerate(shape_positions) if pos in selected]

    return {
        shape: get_article_indices(shape_positions)
        for shape, shape_positions in positions.items()
    }


def _walk(pattern: Pattern, ancestors: tuple) -> Iterator[tuple[tuple, Pattern]]:
    if pattern.is_slot:
        yield ancestors, pattern
    for child in pattern.parts:
        yield from _walk(child, (*ancestors, pattern))


def _select_article_slots(slots: list[_Slot]) -> list[_Slot]:
    """Select one shape's article slots, from the headline to the end of the body."""
    content = _filter_content_slots(slots)
    if not content:
        return []
    body = _find_body_slots(content)
    headlines = (slot for slot in body if "h1" in slot.tags)
    heading = next(headlines, None) or _find_heading(body[0], content, slots)
    if "article" in body[0].tags:
        article = body[0].ancestors[body[0].tags.index("article")]
        body += [
            slot
            for slot in content
            if article in slot.ancestors and not slot.is_in_record
        ]
    elif heading and heading.elements[-1] not in _common_ancestors(slots):
        body += [slot for slot in content if _is_section_of(slot, heading.elements)]
    positions = [slot.place for slot in (*body, heading or body[0])]
    start, end = min(positions), max(positions)
    return [slot for slot in content if start <= slot.place <= end]


def _is_section_of(slot: _Slot, path: tuple[Pattern, ...]) -> bool:
    """Check whether the slot's container is the element at `path` or an unnamed child of it."""
    return slot.elements == path or (
        slot.elements[:-1] == path and not slot.elements[-1].names
    )


def _filter_content_slots(slots: list[_Slot]) -> list[_Slot]:
    """Filter out slots that are boilerplate, template text or link lists.

    Boilerplate markers are ignored on elements enclosing the headline, `main` or the whole page.
    """
    exempt_ancestors = _common_ancestors(slots) if slots[1:] else set()
    for slot in slots:
        if not slot.is_template and BOILERPLATE_TAGS.isdisjoint(slot.tags):
            for landmark in {"h1", "main"}.intersection(slot.tags):
                exempt_ancestors.update(slot.ancestors[: slot.tags.index(landmark) + 1])
    content = [
        slot
        for slot in slots
        if slot.marks <= exempt_ancestors
        and not slot.is_template
        and (not slot.is_links or slot.tags[-1] == "p" or slot.tags[-1] in HEADING_TAGS)
    ]
    return [slot for slot in content if "main" in slot.tags] or content


def _find_body_slots(content: list[_Slot]) -> list[_Slot]:
    """Return the slots of the first sizeable text body. Comments may be longer, but come later."""
    bodies: dict[tuple, list[_Slot]] = defaultdict(list)
    headline_positions = [slot.place for slot in content if _is_headline(slot)]
    article_slots = [
        slot for slot in content if "article" in slot.tags and not slot.is_in_record
    ]
    has_article_headline = any(map(_is_headline, article_slots))
    for slot in article_slots if has_article_headline else content:
        bodies[slot.body].append(slot)
    start = (
        headline_positions[-1] if headline_positions and not has_article_headline else 0
    )
    candidates = [body for body in bodies.values() if body[-1].place >= start]
    sizes = [
        sum(slot.weight for slot in body if slot.tags[-1] not in HEADING_TAGS)
        for body in candidates
    ]
    min_size = max(sizes) * (LEAD_SHARE if headline_positions else PLAIN_SHARE)
    return next(
        body for body, size in zip(candidates, sizes, strict=True) if size >= min_size
    )


def _is_headline(slot: _Slot) -> bool:
    """Check whether the slot is an `h1`, excluding list records and the site name in the header."""
    names = {
        word for pattern in slot.ancestors for word in (pattern.tag, *pattern.names)
    }
    is_site_name = "header" in names and names.isdisjoint({"article", "main"})
    return "h1" in slot.tags and not (is_site_name or slot.is_in_record)


def _find_heading(
    body_start: _Slot, content: list[_Slot], slots: list[_Slot]
) -> _Slot | None:
    """Find the heading that precedes `body_start`, if any.

    A headline must either immediately precede it or share an ancestor that does not span the
    whole page. Any other heading must meet both conditions.
    """
    preceding = [slot for slot in slots if slot.place < body_start.place]
    page_ancestors = _common_ancestors(slots)

    def shares_section(slot: _Slot) -> bool:
        return _common_ancestors([slot, body_start]) > page_ancestors

    headings = [
        s
        for s in reversed(content)
        if s.place < body_start.place and s.tags[-1] in HEADING_TAGS
    ]
    matches = [
        s
        for s in headings
        if _is_headline(s) and (s is preceding[-1] or shares_section(s))
    ]
    matches += [
        slot for slot in headings if slot is preceding[-1] and shares_section(slot)
    ]
    return matches[0] if matches else None


def _common_ancestors(slots: list[_Slot]) -> set[Pattern]:
    return set.intersection(*(set(slot.ancestors) for slot in slots))

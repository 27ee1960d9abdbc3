"""Wrapper induction: infer union-free regular expressions over tag streams by alignment.

Based on RoadRunner (Crescenzi, Mecca and Merialdo, 2001). The first page is the initial wrapper,
and each subsequent page is aligned with it. Text becomes a slot, a sequence that occurs twice in a
row becomes a repeated group, and parts present on only one side become optional.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from operator import attrgetter

from farelake.llm.html_blocks import TEXT_TAGS, Element, Page

TEXT, LINKS, GROUP = "#text", "#links", "#group"


@dataclass(eq=False)
class Pattern:
    """A pattern node: an element, a group of siblings, or a slot with its matched `members`."""

    label: str
    parts: list[Pattern] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    members: list = field(default_factory=list)

    @property
    def tag(self) -> str:
        return self.label.partition(" ")[0]

    @property
    def names(self) -> list[str]:
        return self.label.split(" ")[1:]

    @property
    def is_slot(self) -> bool:
        return self.label in (TEXT, LINKS)

    @property
    def key(self) -> str | tuple:
        """The alignment key. Two patterns can be aligned only if their keys match."""
        return (
            tuple(part.key for part in self.parts)
            if self.label == GROUP
            else self.label
        )

    @property
    def form(self) -> str | tuple:
        """The structural signature that siblings must share to count as repeats.

        For containers with no distinguishing name, such as a bare `div`, it includes the content.
        """
        if self.label == GROUP:
            return _get_forms(self.parts)
        if self.is_slot or self.label in TEXT_TAGS or " " in self.label:
            return self.label
        return (self.label, *((part.form, part.repeated) for part in self.parts))

    def slots(self) -> Iterator[Pattern]:
        """Yield the slots in document order."""
        if self.is_slot:
            yield self
        for part in self.parts:
            yield from part.slots()

    def outline(self) -> list:
        """Serialize the pattern to nested lists, omitting its members."""
        return [
            self.label,
            self.optional,
            self.repeated,
            *(p.outline() for p in self.parts),
        ]

    def __str__(self) -> str:
        inner = "".join(map(str, self.parts)) or self.label
        if self.label not in (TEXT, LINKS, GROUP):
            inner = f"<{self.label}>{inner}</{self.tag}>"
        if self.repeated:
            return f"({inner}){'*' if self.optional else '+'}"
        return f"({inner})?" if self.optional else inner


def from_outline(outline: list, member_factory: Callable[[], object]) -> Pattern:
    """Rebuild a pattern from an outline, calling `member_factory` once per slot, in order."""
    label, optional, repeated, *parts = outline
    members = [member_factory()] if label in (TEXT, LINKS) else []
    return Pattern(
        label,
        [from_outline(p, member_factory) for p in parts],
        optional,
        repeated,
        members,
    )


def from_page(page: Page) -> Pattern:
    """Build the pattern for a single page, with block indices as slot members."""

    def build(node: Element | int) -> Pattern:
        if isinstance(node, Element):
            return Pattern(node.label, _fold_repeats(list(map(build, node.children))))
        block = page.blocks[node]
        is_mostly_links = 2 * block.link_chars > len(block.text)
        return Pattern(LINKS if is_mostly_links else TEXT, members=[node])

    return build(page.root)


def generalize(wrapper: Pattern, sample: Pattern) -> Pattern:
    """Generalize `wrapper` in place to also cover `sample`, which must have the same key."""
    wrapper.optional |= sample.optional
    wrapper.repeated |= sample.repeated
    wrapper.members += sample.members
    if wrapper.parts:
        wrapper.parts = _align(wrapper.parts, sample.parts)
    return wrapper


def _get_forms(parts: Sequence[Pattern]) -> tuple:
    return tuple(part.form for part in parts)


def _align(left: list[Pattern], right: list[Pattern]) -> list[Pattern]:
    """Merge two sibling lists. Mismatches become repeated groups if possible, else optional."""
    if _get_forms(left) == _get_forms(right):
        return list(map(generalize, left, right))
    for repeat_unit in dict.fromkeys(
        part.form for part in (*left, *right) if part.label == GROUP
    ):
        left, right = _fold_group(left, repeat_unit), _fold_group(right, repeat_unit)
    return _merge(left, right, [attrgetter("form"), attrgetter("key")])


def _merge(
    left: list[Pattern], right: list[Pattern], key_funcs: list[Callable]
) -> list[Pattern]:
    """Align on the first key function, then recurse on unmatched spans with the remaining ones."""
    if not (left and right and key_funcs):
        for part in (*left, *right):
            part.optional = True
        return left + right
    merged = []
    key_sequences = (list(map(key_funcs[0], siblings)) for siblings in (left, right))
    alignment = SequenceMatcher(None, *key_sequences, autojunk=False)
    for opcode, left_start, left_end, right_start, right_end in alignment.get_opcodes():
        left_span = left[left_start:left_end]
        right_span = right[right_start:right_end]
        if opcode == "equal":
            merged += map(generalize, left_span, right_span)
        else:
            merged += _merge(left_span, right_span, key_funcs[1:])
    return merged


def _fold_repeats(parts: list[Pattern]) -> list[Pattern]:
    """Collapse consecutive repeats of sibling sequences into repeated groups, shortest first."""
    parts = _fold_neighbours(parts)
    while len(parts) > 3 and (
        repeat_units := _find_shortest_repeats(_get_forms(parts))
    ):
        for repeat_unit in repeat_units:
            parts = _fold_group(parts, repeat_unit)
    return parts


def _find_shortest_repeats(forms: tuple) -> list[tuple]:
    """Return the shortest tandem repeat units of two or more forms, in order.

    A unit always spans an index that is a multiple of its length, so the search only needs to
    expand from those indices.
    """
    for period in range(2, len(forms) // 2 + 1):
        repeat_units, end = [], 0
        for anchor in range(0, len(forms) - period, period):
            if anchor < end or forms[anchor] != forms[anchor + period]:
                continue
            start = end = anchor
            while start and forms[start - 1] == forms[start - 1 + period]:
                start -= 1
            while end + period < len(forms) and forms[end] == forms[end + period]:
                end += 1
            repeat_units += (
                forms[i : i + period] for i in range(start, end - period + 1)[:period]
            )
        if repeat_units:
            return list(dict.fromkeys(repeat_units))
    return []


def _fold_group(parts: list[Pattern], unit: tuple) -> list[Pattern]:
    """Group each sequence of siblings whose forms match `unit`."""
    forms, grouped, i = _get_forms(parts), [], 0
    while i < len(parts):
        size = (
            len(unit) if forms[i] == unit[0] and forms[i : i + len(unit)] == unit else 1
        )
        grouped.append(Pattern(GROUP, parts[i : i + size]) if size > 1 else parts[i])
        i += size
    return _fold_neighbours(grouped)


def _fold_neighbours(parts: list[Pattern]) -> list[Pattern]:
    folded = parts[:1]
    for part in parts[1:]:
        if part.label == folded[-1].label and part.form == folded[-1].form:
            generalize(folded[-1], part).repeated = True
        else:
            folded.append(part)
    return folded

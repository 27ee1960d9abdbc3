"""Parse possibly malformed HTML into a well-formed tree of block elements and text blocks."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

# Inline elements, void elements (no end tag), and elements whose content is not page text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr input link meta param source track".split()
)
OPAQUE_TAGS = frozenset(
    "iframe noscript script style svg template textarea title".split()
)
# Maps a start tag to the elements with optional end tags that it implicitly closes.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "option": {"option"},
}
# Form controls can appear inside a paragraph without closing it.
FORM_CONTROL_TAGS = frozenset({"button", "label", "select", "option"})
DOCUMENT_TAGS = frozenset({"html", "head", "body"})
# Elements that hold text within a larger content container.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)

# Tags and class/id/role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer label menu nav select".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright footer hidden masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Keywords indicating that a name describes the page layout, not the element (e.g. `has-sidebar`).
LAYOUT_WORDS = frozenset("and has no with without".split())
# All tags and keywords used to distinguish article content from boilerplate.
_SEMANTIC_MARKERS = (
    BOILERPLATE_TAGS | BOILERPLATE_WORDS | {"article", "form", "h1", "header", "main"}
)

# Trees deeper than _MAX_DEPTH are flattened, except for the outermost and innermost _KEPT_LEVELS.
_MAX_DEPTH, _KEPT_LEVELS = 100, 30

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*+>?
           | (?P<end>/?) (?P<name>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+ )*+) >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_TOKEN_PATTERN = re.compile(
    r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|(?<=[a-zA-Z])[0-9]+|\b[0-9]{1,2}\b"
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """The text between block-level tags, with the number of characters inside links."""

    text: str
    link_chars: int


@dataclass
class Element:
    """A block-level element. Each child is another element or an index into `Page.blocks`.

    The label is the tag followed by its class, id and role names, with serial numbers stripped.
    """

    label: str
    children: list[Element | int] = field(default_factory=list)
    height: int = 0


class Page:
    """A parsed page, with its text `blocks` in document order and its element tree at `root`.

    Elements that contain no text are dropped.
    """

    def __init__(self, markup: str) -> None:
        self.root = Element("page")
        self.blocks: list[Block] = []
        self._open: list[tuple[str, Element]] = [("", self.root)]
        self._open_counts: dict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False
        pos = 0
        while tag_match := _MARKUP_PATTERN.search(markup, pos):
            self._add_text(markup[pos : tag_match.start()])
            pos = tag_match.end()
            name = (tag_match["name"] or "").lower()
            if name in OPAQUE_TAGS:
                pos = (
                    pos
                    if tag_match["end"]
                    else _find_raw_text_end(markup, name, tag_match)
                )
            elif name:
                self._add_tag(name, bool(tag_match["end"]), tag_match["attributes"])
        self._add_text(markup[pos:])
        self._end_block()
        self._close_down_to(1)
        if self.root.height > _MAX_DEPTH:
            self.root = _limit_tree_depth(self.root)

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if text:
            self._pieces.append(text)
            self._link_chars += len(text) if self._in_link else 0

    def _add_tag(self, name: str, is_end_tag: bool, attributes: str) -> None:
        if name == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif name in VOID_TAGS:
            self._pieces.append(" ")
        elif name not in INLINE_TAGS:
            self._end_block()
            if is_end_tag:
                self._end_element(name)
            elif name not in DOCUMENT_TAGS:
                self._start_element(name, attributes)

    def _start_element(self, name: str, attributes: str) -> None:
        tags_to_close = IMPLICITLY_CLOSED_BY.get(name, set()) | (
            set() if name in FORM_CONTROL_TAGS else {"p"}
        )
        while self._open[-1][0] in tags_to_close:
            self._close_down_to(len(self._open) - 1)
        self._open.append(
            (name, Element(_build_label(name, attributes) if attributes else name))
        )
        self._open_counts[name] += 1

    def _end_element(self, name: str) -> None:
        self._in_link = False
        if not self._open_counts[name]:
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == name:
                self._close_down_to(depth)
                return

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            name, element = self._open.pop()
            self._open_counts[name] -= 1
            if element.children:
                parent = self._open[-1][1]
                parent.children.append(element)
                parent.height = max(parent.height, element.height + 1)

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._open[-1][1].children.append(len(self.blocks))
            self.blocks.append(Block(text, min(self._link_chars, len(text))))
        self._pieces, self._link_chars = [], 0


def extract_semantic_words(names: list[str]) -> set[str]:
    """Split class, id and role names into words, skipping names that describe the page layout."""
    tokenized_names = (name.split("-") for name in names)
    return {
        word
        for words in tokenized_names
        if LAYOUT_WORDS.isdisjoint(words)
        for word in words
    }


def _limit_tree_depth(root: Element) -> Element:
    """Return a depth-limited tree that preserves every block and its ancestors' semantic markers.

    In the middle levels, an element becomes its parent's sibling unless the parent adds a marker.
    """
    sentinel, prev_parent = Element(""), None
    stack = [(root, 0, None, sentinel, frozenset())]
    while stack:
        node, depth, parent, container, inherited_markers = stack.pop()
        if isinstance(node, int) or node.height < _KEPT_LEVELS:
            if parent and parent is not prev_parent:
                container.children.append(Element(parent.label))
            (container.children[-1] if parent else container).children.append(node)
            prev_parent = parent
            continue
        tag, *names = node.label.split(" ")
        markers = _SEMANTIC_MARKERS & {tag} | {
            f".{word}" for word in _SEMANTIC_MARKERS & extract_semantic_words(names)
        }
        if depth > _KEPT_LEVELS and markers <= inherited_markers:
            context = node, container, inherited_markers
        else:
            container.children.append(Element(node.label))
            context = (
                None,
                container.children[-1],
                (
                    inherited_markers | markers
                    if depth > _KEPT_LEVELS
                    else inherited_markers
                ),
            )
        stack += [(child, depth + 1, *context) for child in reversed(node.children)]
    return sentinel.children[0]


def _find_raw_text_end(markup: str, name: str, start_tag: re.Match) -> int:
    """Return the end offset of an opaque element's content, which is not parsed for tags."""
    if start_tag["attributes"].endswith("/"):
        return start_tag.end()
    end_tag = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(
        markup, start_tag.end()
    )
    return end_tag.start() if end_tag else len(markup)


def _build_label(name: str, attributes: str) -> str:
    attr_values = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    raw_names = " ".join(
        attr_values.get(key, "") for key in ("class", "id", "role")
    ).split()
    names = {
        "-".join(_NAME_TOKEN_PATTERN.findall(raw_name)).lower()
        for raw_name in raw_names
    } - {""}
    if "hidden" in attr_values or _HIDDEN_STYLE_PATTERN.search(
        attr_values.get("style", "")
    ):
        names.add("hidden")
    return " ".join([name, *sorted(names)])

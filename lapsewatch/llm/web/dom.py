"""A lenient HTML parser that builds trees of visible elements and text nodes."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

PAGE, TEXT = "#page", "#text"

# Tag names grouped by parsing behaviour.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp "
    "small span strike strong sub sup svg time tt u var wbr".split()
)
NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|iframe|noembed|noframes)(?=[\s/>]){_ATTRIBUTES_PATTERN}.*?(?:</\1(?=[\s/>])[^>]*+>|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAMING_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop", "aria-label"])
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class _OpenElement(NamedTuple):
    """A parser stack entry. `node` receives the element's content; `block` is the stack index of its nearest block."""

    tag: str
    node: int
    block: int
    is_hidden: bool
    is_link: bool


@dataclass
class Forest:
    """Columnar storage for the nodes of several pages, in document order. Each page's root has parent -1.

    `names` holds an element's class, id and role. A text node holds a run of text from one block, prefixed with
    a space unless it continues the previous text. `link_chars` counts how many of its characters are inside links.
    """

    parents: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    names: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    texts: dict[int, str] = field(default_factory=dict)

    @classmethod
    def parse(cls, pages: Iterable[str | None]) -> "Forest":
        forest = cls()
        for html in pages:
            _PageParser(forest).read(html or "")
        return forest

    def add(self, parent: int, tag: str, names: str = "") -> int:
        self.parents.append(parent)
        self.tags.append(tag)
        self.names.append(names)
        self.link_chars.append(0)
        return len(self.tags) - 1


class _PageParser:
    """Parses one page into a forest in linear time, even with deeply nested or unclosed tags."""

    def __init__(self, forest: Forest):
        self.forest = forest
        self.stack = [_OpenElement(PAGE, forest.add(-1, PAGE), 0, False, False)]
        self.positions: dict[str, list[int]] = defaultdict(list)
        self.chunks: dict[int, list[str]] = defaultdict(list)
        self.at_break = True

    def read(self, html: str) -> None:
        leading_text, *tokens = _MARKUP_RE.split(html)
        self.add_text(leading_text)
        for _, slash, tag, attributes, text in zip(*[iter(tokens)] * 5):
            if slash:
                self.close(tag.lower())
            elif tag:
                self.open(tag.lower(), attributes)
            if text:
                self.add_text(text)
        self.forest.texts.update(
            (node, "".join(chunks)) for node, chunks in self.chunks.items()
        )

    def open(self, tag: str, attributes: str) -> None:
        stack = self.stack
        is_block = tag not in INLINE_TAGS
        if tag == "br":
            self.add_text(" ")
        elif is_block:
            self.at_break = True
        if tag in VOID_TAGS or (tag in NON_PROSE_TAGS and attributes.endswith("/")):
            return
        while is_block and (
            (enclosing_tag := stack[stack[-1].block].tag) == "p"
            or enclosing_tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            self.pop_to(stack[-1].block)
        if tag == "a":
            self.close(tag)
        top = stack[-1]
        names, is_hidden = _parse_attributes(attributes) if attributes else ("", False)
        is_hidden = is_hidden or top.is_hidden or tag in NON_PROSE_TAGS
        node = (
            self.forest.add(top.node, tag, names)
            if (is_block or names) and not is_hidden
            else top.node
        )
        self.positions[tag].append(len(stack))
        stack.append(
            _OpenElement(
                tag,
                node,
                len(stack) if is_block else top.block,
                is_hidden,
                top.is_link or tag == "a",
            )
        )

    def close(self, tag: str) -> None:
        """Handle an end tag. Inline end tags cannot close their enclosing block; any heading tag closes any heading."""
        block = self.stack[-1].block
        if tag in HEADING_TAGS and self.stack[block].tag in HEADING_TAGS:
            tag = self.stack[block].tag
        if tag not in INLINE_TAGS:
            self.at_break = True
        if (open_positions := self.positions[tag]) and (
            tag not in INLINE_TAGS
            or tag in NON_PROSE_TAGS
            or open_positions[-1] > block
        ):
            self.pop_to(open_positions[-1])

    def pop_to(self, position: int) -> None:
        while len(self.stack) > position:
            self.positions[self.stack.pop().tag].pop()

    def add_text(self, raw_text: str) -> None:
        forest, top = self.forest, self.stack[-1]
        if top.is_hidden or (self.at_break and not raw_text.strip()):
            return
        node = len(forest.tags) - 1
        text = _decode_entities(raw_text)
        if (
            self.at_break
            or forest.tags[node] != TEXT
            or forest.parents[node] != top.node
        ):
            node = forest.add(top.node, TEXT)
        self.chunks[node].append(" " + text if self.at_break else text)
        forest.link_chars[node] += top.is_link * len(text)
        self.at_break = False


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return the concatenated values of an element's naming attributes (class, id, etc.) and whether it is hidden."""
    names, is_hidden = "", False
    for name, value in _ATTRIBUTE_RE.findall(attributes):
        name = name.lower()
        if name in _NAMING_ATTRIBUTES:
            names += f" {value}"
        is_hidden = (
            is_hidden
            or name == "hidden"
            or (name == "style" and bool(_HIDDEN_STYLE_RE.search(value)))
        )
    return names, is_hidden


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate numeric references: int() rejects thousands of digits, and eight already exceed the Unicode range.
    return unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )

"""Parse possibly malformed HTML in a single pass into visible text blocks and their containing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import Self

# Element categories from the HTML standard.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rb rp rt ruby
    s samp small source span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element with lowercased attribute names and values."""

    tag: str
    attributes: dict[str, str]
    parent: Self | None


@dataclass(frozen=True, slots=True)
class TextBlock:
    """A block of whitespace-normalised text. ``linked`` is the number of characters inside links."""

    element: Element
    text: str
    linked: int


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return a page's block-level elements and text blocks in document order. The first element is the body."""
    parser, position = _PageParser(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        parser.add_text(html[position : match.start()])
        position = match.end()
        closing_slash, tag, attrs = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.end(tag)
        elif tag in RAW_TEXT_TAGS:
            position = (
                position
                if attrs.endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            )
        else:
            parser.start(
                tag,
                {
                    name: "".join(value)
                    for name, *value in _ATTRIBUTE_PATTERN.findall(attrs.lower())
                },
            )
            if tag in INVISIBLE_TAGS and attrs.endswith("/"):
                parser.end(tag)
    parser.add_text(html[position:])
    parser.finish()
    return parser.elements, parser.blocks


class _PageParser:
    """Track open elements while parsing. The tree omits inline elements, so unclosed ones cannot affect nesting."""

    def __init__(self):
        self.elements = [Element("body", {}, None)]
        self.blocks = []
        self._current = self.elements[0]
        self._open = Counter()
        self._parts = []
        self._linked = 0
        self._link_owner = None
        self._hidden_tag = None
        self._hidden_depth = 0
        self._hidden_owner = None

    def add_text(self, text: str) -> None:
        if text and not self._hidden_depth:
            text = (
                unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            self._linked += len(text.strip()) if self._link_owner else 0

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in VOID_TAGS:
            self.add_text(" " if tag in ("br", "hr") else "")
            return
        if tag == "a" and "href" in attributes:
            self._link_owner = self._current
        elif tag not in INLINE_TAGS and tag not in INVISIBLE_TAGS:
            self._end_block()
            while (
                self._current.tag in ("p", *IMPLIED_END_TAGS.get(tag, ()))
                and not self._hides_children()
            ):
                self._leave()
            self._current = Element(tag, attributes, self._current)
            self._open[tag] += 1
            self.elements.append(self._current)
        if self._hidden_depth:
            self._hidden_depth += tag == self._hidden_tag
        elif tag in INVISIBLE_TAGS or _is_hidden(attributes):
            # Content stays hidden until the current block closes or, for a non-block element, until its own end tag.
            self._hidden_tag = (
                tag if tag in INLINE_TAGS or tag in INVISIBLE_TAGS else None
            )
            self._hidden_depth, self._hidden_owner = 1, self._current

    def end(self, tag: str) -> None:
        if self._hidden_depth and tag == self._hidden_tag:
            self._hidden_depth -= 1
            while not self._hidden_depth and self._current is not self._hidden_owner:
                self._leave()
        if tag == "a":
            self._link_owner = None
        elif self._open[tag]:
            self._end_block()
            while self._leave().tag != tag:
                pass
        elif tag in ("p", "br"):
            self.add_text(" ")

    def finish(self) -> None:
        self._hidden_depth = 0
        self._end_block()

    def _end_block(self) -> None:
        if self._parts and not self._hides_children():
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    TextBlock(self._current, text, min(self._linked, len(text)))
                )
            self._parts, self._linked = [], 0

    def _hides_children(self) -> bool:
        """Return whether a hidden inline element is open. Its children must not split the surrounding text block."""
        return bool(self._hidden_depth and self._hidden_tag)

    def _leave(self) -> Element:
        closed = self._current
        if closed is self._hidden_owner:
            self._hidden_depth = 0
            self._end_block()
        if closed is self._link_owner:
            self._link_owner = None
        self._open[closed.tag] -= 1
        self._current = closed.parent
        return closed


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )

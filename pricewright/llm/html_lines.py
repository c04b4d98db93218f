"""Parse an HTML page into lines of text, one per block."""

import html
import re
from dataclasses import dataclass

# Matches a comment, declaration or tag. If unclosed, the match extends to the end of the page.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# Raw text elements, whose content is neither parsed as markup nor included in the output.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in "script style title textarea noscript iframe".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Containers define the page layout, widgets contribute no text, and blocks end a line.
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header html main menu nav section td".split()
)
_WIDGET_TAGS = frozenset("audio button canvas object select svg template video".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        """address blockquote br caption dd details dl dt fieldset figcaption figure hr li ol p pre
        summary table tbody tfoot th thead tr ul""".split()
    )
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and its nearest `block`, `container` and `article` (ancestor or self).

    Its subtree spans the elements numbered `number` to `last`. `depth` is its container nesting
    depth.
    """

    tag: str
    attributes: dict[str, str]
    number: int = 0
    last: float = float("inf")
    parent: "Element | None" = None
    block: "Element | None" = None
    container: "Element | None" = None
    article: "Element | None" = None
    depth: int = 0
    hidden: bool = False
    in_link: bool = False
    has_blocks: bool = False

    def holds(self, other: "Element") -> bool:
        return self.number <= other.number <= self.last


@dataclass(slots=True)
class Line:
    """The text of one block and the number of its characters inside links.

    `shared_depth` is the number of containers it shares with the previous line.
    """

    text: str
    link_chars: int
    block: Element
    shared_depth: int

    @property
    def box(self) -> Element:
        """The line's container, or the parent container if the former is a text-only paragraph."""
        container = self.block.container
        is_paragraph = (
            container.tag in ("div", "td", "center") and not container.has_blocks
        )
        return (
            container.parent.container
            if is_paragraph and container.article is not container
            else container
        )


def extract_text_lines(page: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines in document order, and its elements indexed by number.

    Runs in time linear in the page length, even for deeply nested or malformed markup.
    """
    parser, position = _LineParser(), 0
    while match := _MARKUP.search(page, position):
        parser.text(page[position : match.start()])
        position = match.end()
        closing, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        if closing:
            parser.close(name)
        elif name in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[name].search(page, position).end()
        else:
            parser.open(name, attributes)
    parser.text(page[position:])
    parser.end_line()
    return parser.lines, parser.elements


class _LineParser:
    def __init__(self):
        self.top = Element("", {})
        self.top.block = self.top.container = self.top
        self.elements = [self.top]
        self.lines: list[Line] = []
        self._open_tags: dict[str, int] = {}
        self._parts: list[str] = []
        self._link_chars = 0
        self._shared_depth = 0

    def text(self, raw: str) -> None:
        if raw and not self.top.hidden:
            self._parts.append(text := _decode_entities(raw))
            if self.top.in_link:
                self._link_chars += len(" ".join(text.split()))

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._link_chars, self.top.block, self._shared_depth)
            )
            self._shared_depth = self.top.depth
        self._parts, self._link_chars = [], 0

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag == "a":
            self.close("a")
        if tag in _BLOCK_TAGS:
            self.end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self.top.block.tag, ()):
                self.close(self.top.block.tag)
            self.top.block.has_blocks = True
        if (
            tag in _VOID_TAGS
            or raw_attributes.endswith("/")
            and raw_attributes[-2:-1] in " \"'"
        ):
            return
        parent = self.top
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        element = Element(tag, attributes, len(self.elements), parent=parent)
        element.depth = parent.depth + (tag in _CONTAINER_TAGS)
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.container = element if tag in _CONTAINER_TAGS else parent.container
        is_article = tag in ("article", "main") or attributes.get("role") in (
            "article",
            "main",
        )
        element.article = element if is_article else parent.article
        element.in_link = (
            parent.in_link and tag != "p" or tag == "a" and "href" in attributes
        )
        element.hidden = parent.hidden or _is_hidden(tag, attributes)
        self.elements.append(element)
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1
        self.top = element

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._open_tags.get(tag):
            closed = self.top
            if closed.block is closed:
                self.end_line()
            self._open_tags[closed.tag] -= 1
            closed.last, self.top = len(self.elements) - 1, closed.parent
            self._shared_depth = min(self._shared_depth, self.top.depth)
            if closed.tag == tag:
                return


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "")
    is_marked_hidden = "hidden" in attributes or "display:none" in style
    return (
        tag in _WIDGET_TAGS or is_marked_hidden and tag not in ("html", "body", "main")
    )


def _decode_entities(raw: str) -> str:
    # Truncate numeric character references: Python rejects very long integer strings, and any
    # value with more than seven digits is out of range anyway.
    return (
        html.unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw)) if "&" in raw else raw
    )

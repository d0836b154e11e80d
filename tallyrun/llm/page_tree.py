"""Parse a web page into an element tree and the text passages between block tags."""

import re
from dataclasses import dataclass
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tags grouped by how they are parsed and rendered.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template "
    "textarea title video".split()
)
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_TOP_LEVEL_TAGS = frozenset(("html", "head", "body"))
# Each start tag implicitly closes the listed elements if they are the innermost open blocks.
# Any block tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead", "tbody", "caption"),
    **dict.fromkeys(HEADINGS, tuple(HEADINGS)),
}

# Unterminated markup matches to the end of the page, so nothing is scanned twice. The standard
# library parser takes quadratic time on such pages.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# References this long can exceed Python's digit limit for string-to-int conversion.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{600,};?")


@dataclass(eq=False)
class Element:
    """An HTML element. ``block`` is itself for a block element, or its nearest block ancestor."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = None

    def __post_init__(self) -> None:
        self.is_block = self.parent is None or self.tag in _BLOCK_TAGS
        self.block: Element = self if self.is_block else self.parent.block
        self.is_shown = self.tag not in _NON_TEXT_TAGS and (
            self.parent is None or self.parent.is_shown
        )


@dataclass
class Passage:
    """The text between two block tags, stored as (parent element, text) fragments."""

    block: Element
    fragments: list[tuple[Element, str]]


@dataclass
class Page:
    """A parsed page, with ``elements`` (root first) and ``passages`` in document order."""

    elements: list[Element]
    passages: list[Passage]


def parse_page(html: str) -> Page:
    """Parse HTML, tolerating malformed markup. Unclosed elements are closed with their parent."""
    builder, position = _PageBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : markup.start()])
        slash, name, attributes = markup.groups("")
        tag, position = name.lower(), markup.end()
        if slash:
            builder.end_element(tag)
        elif tag and not (tag in _NON_TEXT_TAGS and attributes.endswith("/")):
            pairs = _ATTRIBUTE_PATTERN.findall(attributes)
            builder.start_element(
                tag, {key.lower(): value.strip("\"'") for key, value in pairs}
            )
            if tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    builder.add_text(html[position:])
    builder.end_passage()
    return builder.page


class _PageBuilder:
    def __init__(self) -> None:
        self._open = [Element("body", {})]
        self._n_open: dict[str, int] = {}
        self._fragments: list[tuple[Element, str]] = []
        self._after_break = False
        self.page = Page([self._open[0]], [])

    def start_element(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS and self._open[-1].is_shown:
            self.end_passage()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                innermost := self._open[-1].block.tag
            ) == "p" or innermost in tags_to_close:
                self.end_element(innermost)
        elif tag == "br":
            self._break_line()
        elif tag == "a" and self._open[-1].tag == "a":
            self.end_element(tag)
        if tag not in _VOID_TAGS and tag not in _TOP_LEVEL_TAGS:
            element = Element(tag, attributes, self._open[-1])
            self._open.append(element)
            self._n_open[tag] = self._n_open.get(tag, 0) + 1
            self.page.elements.append(element)

    def end_element(self, tag: str) -> None:
        if tag in HEADINGS and self._open[-1].block.tag in HEADINGS:
            tag = self._open[-1].block.tag
        while self._n_open.get(tag):
            if self._open[-1].is_block and self._open[-1].is_shown:
                self.end_passage()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def add_text(self, raw_text: str) -> None:
        if raw_text and self._open[-1].is_shown:
            text = unescape(
                _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", raw_text)
            )
            self._fragments.append((self._open[-1], text))
            self._after_break = self._after_break and text.isspace()

    def end_passage(self) -> None:
        if self._fragments:
            self.page.passages.append(
                Passage(self._fragments[0][0].block, self._fragments)
            )
            self._fragments = []
        self._after_break = False

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self.end_passage()
        else:
            self.add_text(" ")
            self._after_break = True

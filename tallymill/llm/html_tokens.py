"""Tokenize HTML, including malformed markup, into a balanced stream of block tags and text blocks."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

TEXT, LINK, CLOSE = "#text", "#link", "/"

# Link density threshold: a block with at least this fraction of its text inside links is a LINK.
LINK_SHARE = 0.7

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_BREAK_TAGS = frozenset("body head hr html tbody tfoot thead".split())

# Per start tag: the open elements it implicitly closes, and the scope boundaries that stop the search for them.
_ITEM = ({"li"}, {"ul", "ol", "menu"})
_TERM = ({"dt", "dd"}, {"dl"})
_CELL = ({"td", "th"}, {"table"})
_ROW = ({"tr"}, {"table"})
_IMPLIED_END_TAGS = {
    "li": _ITEM,
    "dt": _TERM,
    "dd": _TERM,
    "td": _CELL,
    "th": _CELL,
    "tr": _ROW,
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (title|textarea|noscript|template|iframe|svg|select|button)(?=[\s/>])(?:(?!<\2[\s/>]).)*?</\2\s*>
           | (/?[a-z][^\s/>]*) ((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*) (?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SERIAL_NUMBER = re.compile(r"[-_]\d+|\d{3,}")
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


class Page(NamedTuple):
    """A parsed page. ``tokens`` has a label and a ``CLOSE`` per element, and ``TEXT`` or ``LINK`` per text block."""

    tokens: tuple[str, ...]
    blocks: list[str]


def parse_page(html: str) -> Page:
    """Parse HTML into tokens and text blocks.

    Elements without text, scripts, styles, comments and form controls are skipped, and inline tags are stripped.
    A line break is treated as a space, and two consecutive line breaks end a block.
    """
    parser = _PageParser()
    parts = _MARKUP.split(html.removeprefix("\ufeff"))
    parser.text(parts[0])
    for tag, attributes, text in zip(parts[3::5], parts[4::5], parts[5::5]):
        if tag:
            parser.tag(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    parser.close_down_to(0)
    return Page(tuple(parser.tokens), parser.blocks)


def _build_label(tag_name: str, attributes: str) -> str:
    """Build an element's label from its tag and markup names, stripping page-specific serial numbers.

    Ids are prefixed with ``#``. Heading ids are ignored because they are only anchors for the heading text.
    """
    names = set()
    for attribute, value in _ATTRIBUTE.findall(attributes):
        attribute, value = attribute.lower(), value.strip("\"'")
        if attribute in ("class", "role", "itemprop"):
            names.update(_SERIAL_NUMBER.sub("", value).split())
        elif attribute == "id" and tag_name not in HEADINGS:
            names.update(f"#{word}" for word in _SERIAL_NUMBER.sub("", value).split())
        elif attribute == "hidden" or (
            attribute == "style" and "display:none" in value.lower().replace(" ", "")
        ):
            names.add("hidden")
    return " ".join([tag_name, *sorted(names)])


class _PageParser:
    def __init__(self) -> None:
        self.tokens: list[str] = []
        self.blocks: list[str] = []
        self._names: list[str] = []
        self._labels: list[str] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._written = self._link_length = 0
        self._pieces: list[str] = []
        self._in_link = self._after_break = False

    def text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        self._pieces.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._in_link:
            self._link_length += sum(map(str.isalnum, text))

    def tag(self, tag: str, attributes: str) -> None:
        name = tag.removeprefix("/")
        if name in _BLOCK_TAGS:
            self.end_block()
            if tag == name:
                self._open(name, attributes)
            else:
                self._close(name)
        elif name == "a":
            self._in_link = tag == name and "href" in attributes.lower()
        elif name in _BREAK_TAGS or (name == "br" and self._after_break):
            self.end_block()
        elif name == "br":
            self._pieces.append(" ")
            self._after_break = True

    def end_block(self) -> None:
        if not self._pieces:
            return
        if block := " ".join("".join(self._pieces).split()):
            is_link = self._link_length and self._link_length >= LINK_SHARE * sum(
                map(str.isalnum, block)
            )
            self.tokens += self._labels[self._written :]
            self.tokens.append(LINK if is_link else TEXT)
            self.blocks.append(block)
            # Reset the link state so that an unclosed <a> does not turn the rest of the page into links.
            self._written, self._in_link = len(self._labels), False
        self._pieces, self._link_length, self._after_break = [], 0, False

    def close_down_to(self, depth: int) -> None:
        if self._written > depth:
            self.tokens += [CLOSE] * (self._written - depth)
            self._written = depth
        for name in self._names[depth:]:
            self._depths[name].pop()
        del self._names[depth:], self._labels[depth:]

    def _open(self, name: str, attributes: str) -> None:
        open_tags = self._names
        if open_tags and (open_tags[-1] == "p" or open_tags[-1] in HEADINGS):
            self.close_down_to(len(open_tags) - 1)
        if name in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[name]
            depth = max(map(self._innermost, tags_to_close))
            if depth > max(map(self._innermost, scope_tags)):
                self.close_down_to(depth)
        self._depths[name].append(len(open_tags))
        open_tags.append(name)
        self._labels.append(_build_label(name, attributes) if attributes else name)

    def _close(self, name: str) -> None:
        if self._depths[name]:
            self.close_down_to(self._innermost(name))

    def _innermost(self, name: str) -> int:
        depths = self._depths[name]
        return depths[-1] if depths else -1

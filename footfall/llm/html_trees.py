"""Parse HTML into an element tree and its visible text, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
# Maps a start tag to (tags it implicitly closes, scope tags). An element stays open if a scope
# tag is open inside it.
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits, so long character references are
# truncated. Eight digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Element(NamedTuple):
    """A tree node.

    ``parent`` and ``block`` are indices in document order. ``block`` is the nearest block-level
    element, which may be this one.
    """

    tag: str
    attributes: dict[str, str | None]
    parent: int
    block: int
    is_unseen: bool
    is_code: bool


class TextRun(NamedTuple):
    """Text between two tags. Runs with the same ``line`` have no block boundary between them."""

    text: str
    element: int
    line: int
    is_link: bool


def parse(html: str) -> tuple[list[Element], list[TextRun]]:
    """Return the elements (root first) and the text runs, both in document order."""
    builder = _TreeBuilder()
    builder.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    builder.close()
    return builder.elements, builder.runs


class _TreeBuilder(HTMLParser):
    """Builds the tree with browser-style implied end tags, in O(1) per tag at any depth."""

    def __init__(self):
        super().__init__()
        self.elements = [Element("", {}, 0, 0, False, False)]
        self.runs: list[TextRun] = []
        self._open = [0]
        self._open_by_tag: dict[str, list[int]] = defaultdict(list)
        self._line = 0
        self._in_link = False

    def close(self) -> None:
        """Finish parsing, ensuring an unclosed link does not mark all later text as link text."""
        super().close()
        if self._in_link:
            link_index = self._innermost("a")
            self.runs = [
                r._replace(is_link=False) if r.element > link_index else r
                for r in self.runs
            ]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._line += 1
            self._close(self._innermost("p"))
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (index := self._innermost(*tags_to_close)) > self._innermost(
                *scope_tags
            ):
                self._close(index)
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        index = len(self.elements)
        parent = self.elements[self._open[-1]]
        attributes = dict(attrs)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        self.elements.append(
            Element(
                tag,
                attributes,
                parent=self._open[-1],
                block=index if tag in _BLOCK_TAGS else parent.block,
                is_unseen=parent.is_unseen or tag in _IGNORED_TAGS or bool(is_hidden),
                is_code=parent.is_code or tag in ("pre", "code"),
            )
        )
        self._open.append(index)
        self._open_by_tag[tag].append(index)
        if tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        self._line += tag in _BLOCK_TAGS
        self._in_link &= tag != "a"
        if tag not in ("body", "html"):
            self._close(
                self._innermost(*HEADINGS) if tag in HEADINGS else self._innermost(tag)
            )

    def handle_data(self, data: str) -> None:
        if data and not self.elements[self._open[-1]].is_unseen:
            self.runs.append(TextRun(data, self._open[-1], self._line, self._in_link))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _innermost(self, *tags: str) -> int:
        """Return the index of the innermost open element matching ``tags``, or 0 (the root)."""
        return max(
            [stack[-1] for tag in tags if (stack := self._open_by_tag[tag])], default=0
        )

    def _close(self, index: int) -> None:
        """Close an element and its descendants.

        This is a no-op for the root and for visible inline elements that contain an open block.
        """
        element = self.elements[index]
        is_inline = element.block != index and not element.is_unseen
        if index == 0 or (is_inline and self.elements[self._open[-1]].block > index):
            return
        while self._open[-1] >= index:
            tag = self.elements[self._open.pop()].tag
            self._open_by_tag[tag].pop()
            self._in_link &= tag != "a"

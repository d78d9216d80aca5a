"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"

# HTML tag categories.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# int() rejects strings with thousands of digits. Truncating is safe: eight significant digits already exceed Unicode.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """A node of the block tree. ``names`` concatenates the element's class, id and role. Only leaves have text."""

    parent: int
    depth: int
    tag: str
    names: str = ""
    text: str = ""
    link_chars: int = 0


def parse_blocks(html: str) -> list[Node]:
    """Return the nodes in document order, parents before children. The first node is the root, with parent -1."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html))
    builder.close()
    return builder.nodes


class _OpenElement(NamedTuple):
    tag: str
    block: int
    silent: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(-1, 0, "#page")]
        self._open = [_OpenElement("#page", 0, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].silent:
                self._end_text()
            return
        if tag in _BLOCK_TAGS and not self._open[-1].silent or tag == "p":
            self._end_from(self._innermost(("p",)))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            self._end_from(close_depth if close_depth > scope_depth else 0)

        attributes = dict(attrs)
        _, block, skip_text = self._open[-1]
        hidden = "hidden" in attributes or bool(
            attrs and _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        skip_text = (
            skip_text
            or tag in _NON_CONTENT_TAGS
            or hidden
            and tag not in ("html", "body")
        )
        if tag in _BLOCK_TAGS and not skip_text:
            self._end_text()
            # Ignore heading ids: they repeat the heading text and say nothing about its role.
            name_attrs = (
                ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
            )
            self._add(tag, " ".join(filter(None, map(attributes.get, name_attrs))))
            block = len(self.nodes) - 1
        self._depths[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, block, skip_text))

    def handle_endtag(self, tag: str) -> None:
        depth = self._innermost(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,))
        if (
            depth
            and tag not in _BLOCK_TAGS
            and not self._open[depth].silent
            and depth < len(self._open) - 1
        ):
            # A misnested inline end tag leaves its descendants open.
            self._depths[tag].pop()
        else:
            self._end_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].silent:
            self._pieces.append(data)
            self._link_chars += len(data) if self._depths["a"] else 0

    def close(self) -> None:
        super().close()
        self._end_text()

    def _add(
        self, tag: str, names: str = "", text: str = "", link_chars: int = 0
    ) -> None:
        parent = self._open[-1].block
        self.nodes.append(
            Node(parent, self.nodes[parent].depth + 1, tag, names, text, link_chars)
        )

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _end_from(self, depth: int) -> None:
        """Close the open element at ``depth`` and all its descendants. Depth 0 (the root) is a no-op."""
        while 0 < depth < len(self._open):
            if self._open[-1].block != self._open[-2].block:
                self._end_text()
            depths = self._depths[self._open.pop().tag]
            if depths and depths[-1] == len(self._open):
                depths.pop()

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._add(TEXT_TAG, text=text, link_chars=min(self._link_chars, len(text)))
        self._pieces, self._link_chars = [], 0

"""Parse an HTML page into text blocks, each linked to its element in the document tree."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# Matches a comment, a non-prose element, a tag or a declaration. Each alternative can match to the
# end of the input, so malformed markup is never scanned twice.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/).*?(?:</\1[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*")

# HTML tag categories: block-level elements, void elements, and elements whose text is skipped.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Open elements that each start tag implicitly closes. Every block-level tag also closes a <p>.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}} | dict.fromkeys(
    [*HEADING_TAGS, "p"], HEADING_TAGS
)
_IMPLIED_END_TAGS |= dict.fromkeys(["dd", "dt"], {"dd", "dt"}) | dict.fromkeys(
    ["td", "th"], {"td", "th"}
)


@dataclass(eq=False)
class Element:
    """A block-level element spanning block indices ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    depth: int
    first: int
    end: int = 0


@dataclass
class Block:
    """The text between two block boundaries, with its link density."""

    text: str
    link_share: float
    element: Element


class Page:
    """Leniently parse any string as HTML into ``blocks`` and ``elements``, in document order."""

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("", {}, None, 0, 0)]
        # Stack of open tags: (tag, nearest block-level element, is_hidden, in_link).
        self._open = [("", self.elements[0], False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._texts: list[str] = []
        self._linked, self._after_break = 0, False

        parts = _MARKUP.split(html)
        texts, _, closing_slashes, tags, attribute_strings = (
            parts[group::5] for group in range(5)
        )
        for text, closing_slash, tag, raw_attributes in zip(
            texts, closing_slashes, tags, attribute_strings
        ):
            if text:
                self._add_text(text)
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), raw_attributes)
        self._add_text(parts[-1])
        self._end_block()
        self._close_from(1)
        self.elements[0].end = len(self.blocks)

    def _add_text(self, text: str) -> None:
        _, _, is_hidden, in_link = self._open[-1]
        if is_hidden:
            return
        if "&" in text:
            text = unescape(_OVERLONG_NUMBER.sub(r"&#\1", text))
        self._texts.append(text)
        self._linked += len(text.strip()) if in_link else 0
        self._after_break = self._after_break and text.isspace()

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            # A single <br> counts as whitespace; two in a row start a new paragraph.
            if self._after_break:
                self._end_block()
            self._texts.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._open[-1][1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(self._depths[open_tag][-1])
        elif tag == "a":
            self._end_tag(tag)
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and tag != "a" and tag not in _BLOCK_TAGS
        ):
            return

        _, element, is_hidden, in_link = self._open[-1]
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        is_hidden = is_hidden or tag in _SKIPPED_TAGS or "hidden" in attributes
        is_hidden = is_hidden or (
            "style" in attributes and bool(_INVISIBLE.search(attributes["style"]))
        )
        if tag in _BLOCK_TAGS:
            element = Element(
                tag, attributes, element, element.depth + 1, len(self.blocks)
            )
            self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element, is_hidden, in_link or "href" in attributes))

    def _end_tag(self, tag: str) -> None:
        """Close the matching open tag, if any. An inline end tag never closes a block."""
        depths = self._depths[tag]
        if tag in _BLOCK_TAGS:
            self._end_block()
        if depths and (
            tag in _BLOCK_TAGS
            or tag in _SKIPPED_TAGS
            or self._is_in_this_block(depths[-1])
        ):
            self._close_from(depths[-1])

    def _is_in_this_block(self, depth: int) -> bool:
        return self._open[depth][1] is self._open[-1][1]

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, element, _, _ = self._open.pop()
            self._depths[tag].pop()
            if tag in _BLOCK_TAGS:
                element.end = len(self.blocks)

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                Block(text, min(self._linked / len(text), 1.0), self._open[-1][1])
            )
        self._texts, self._linked, self._after_break = [], 0, False

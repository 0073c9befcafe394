"""Cutting a web page into its text blocks, each with the path of tags above it."""

from __future__ import annotations

import html
import math
import re
from typing import NamedTuple

# Elements whose text is never part of a page's visible text.
HIDDEN = "script|style|title|noscript|template|textarea|svg|iframe|object"
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time",
          "tt", "u", "var"}
SPACING = {"br", "img", "wbr"}
VOID = {"area", "base", "col", "embed", "hr", "input", "link", "meta", "param", "source", "track"}
# An open element of the value's kinds ends where the key starts, up to the list or table
# that both are in.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
        "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|</?[a-z][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A run of text without a block border; white space is one space and trimmed."""

    text: str
    path: tuple[str, ...]   # tags above, and "." with each word of their class, id and role
    linked: int             # how many characters stand in links
    left: int               # elements closed since the block before
    entered: int            # elements opened since then
    headed: bool            # the element that the last top heading stands in is open


def element_names(tag: str, attributes: str) -> tuple[str, ...]:
    """``tag`` and the words of its class, id and role, lower-cased."""
    if "=" not in attributes:
        return (tag,)
    return (tag, *[f".{part.lower()}" for value in _NAMES.findall(attributes)
                   for part in _NAME_PARTS.findall(value)])


def page_blocks(page: str | None) -> list[Block]:
    """The text blocks of a whole page in order; a null or empty page has none.

    Broken markup is read as far as it goes: unknown ends are skipped and an
    end tag closes everything opened since its start.
    """
    page = page or ""
    blocks: list[Block] = []
    open_tags: list[tuple[str, ...]] = []
    parts: list[str] = []
    linked = at = 0
    in_link = False
    depth_before = shared = 0   # of the last block, and what of it is still open
    headed_from = math.inf      # depth of what the last top heading stands in

    def close_block() -> None:
        nonlocal linked, depth_before, shared
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, tuple(n for names in open_tags for n in names), linked,
                                depth_before - shared, len(open_tags) - shared,
                                len(open_tags) >= headed_from))
            depth_before = shared = len(open_tags)
        parts.clear()
        linked = 0

    def close(tags: set[str], within: set[str]) -> None:
        nonlocal shared, headed_from
        for depth in range(len(open_tags) - 1, -1, -1):
            if open_tags[depth][0] in tags:
                del open_tags[depth:]
                shared = min(shared, depth)
                if depth < headed_from:
                    headed_from = math.inf
                return
            if open_tags[depth][0] in within:
                return

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in SPACING:
            parts.append(" ")
        elif tag in INLINE:
            in_link = not m[2] if tag == "a" else in_link
        else:
            close_block()
            in_link = False
            if m[2]:
                close({tag}, set())
            elif tag not in VOID:
                close({"p"}, {"table", "td", "button"})
                close(*ENDS.get(tag, (set(), set())))
                if tag == "h1":
                    headed_from = len(open_tags)
                open_tags.append(element_names(tag, m[4]))
    parts.append(page[at:])
    close_block()
    return blocks

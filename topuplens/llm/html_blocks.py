"""Cutting HTML into its leaf blocks: a text and the elements it stands in."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|template|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^"'>])*)>
    |<[!?][^>]*>""",
    re.I | re.S | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Starting one of these ends an open one of its group, up to the list or table around it.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_BOUNDS = frozenset("ul ol dl table div section article aside nav main header footer form body".split())


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str


def leaf_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order, with white space and character references resolved.

    A path names the open elements, outermost first, each followed by its classes, id and
    role as ``.name``. Inline elements don't part a text, and ``br`` is white space.
    """
    page, blocks, open_, parts, at = html or "", [], [], [], 0

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append(Block(tuple(n for names in open_ for n in names), text))

    def ended(wanted: set[str], bounds: frozenset[str]) -> None:
        for k in range(len(open_) - 1, -1, -1):
            if open_[k][0] in wanted:
                del open_[k:]
                return
            if open_[k][0] in bounds:
                return

    for m in _MARKUP.finditer(page):
        parts.append(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in INLINE or tag == "br":
            continue
        close()
        if m["end"]:
            ended({tag}, frozenset())
        elif tag not in VOID:
            if tag in _SIBLINGS:
                ended(_SIBLINGS[tag], _BOUNDS)
            elif tag in _BOUNDS or tag in {"h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote"}:
                ended({"p"}, _BOUNDS)
            names = [x.lower() for found in _NAMES.findall(m["rest"]) for x in re.split(r"[\s_-]+", "".join(found)) if x]
            open_.append((tag, *(f".{x}" for x in names)))
    parts.append(page[at:])
    close()
    return blocks

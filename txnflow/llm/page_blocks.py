"""Text blocks of an HTML page, with the elements around them."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

# Elements that stand in a line of text. All others begin and end blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp select small span strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|svg|iframe|textarea|select|title"
# An open one of these ends where another of the same group begins.
CLOSES = {**dict.fromkeys(("p", "h1", "h2", "h3", "h4", "h5", "h6"), "p"), "li": "li", "dt": "dt", "dd": "dt", "tr": "tr", "td": "td", "th": "td"}

# What stands between a tag's name and its end. A quote opens a value only after an equals sign; elsewhere it is a character like others.
VALUE = r"""=\s*+"[^"]*+"|=\s*+'[^']*+'"""
ATTRIBUTES = rf"(?:{VALUE}|[^>])*+"

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b(?:{VALUE}|/(?!>)|[^>/])*+/>|<({HIDDEN})\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES})>|<[!?][^>]*>|<[a-zA-Z/][^<>]*\Z",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(class|id|role|data-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
NAME_PARTS = re.compile(r"[a-z]+")
SPACE = re.compile(r"\s+")


@dataclass
class Block:
    text: str
    tags: tuple[str, ...]
    names: frozenset[str]
    linked: int = 0
    label: str | None = None


@dataclass
class Element:
    tag: str
    names: frozenset[str]
    label: str | None = field(default=None)


def blocks(page: str | None) -> list[Block]:
    """The page's non-empty blocks in order, each with white space collapsed and character references decoded."""
    found: list[Block] = []
    around: list[Element] = []
    text: list[str] = []
    in_link, linked, at = False, 0, 0
    page = page or ""

    def end_block() -> None:
        nonlocal linked
        joined = SPACE.sub(" ", html.unescape("".join(text))).strip()
        if joined:
            names = frozenset().union(*(e.names for e in around))
            label = next((e.label for e in reversed(around) if e.label), None)
            found.append(Block(joined, tuple(e.tag for e in around), names, linked, label))
        text.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at : token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        closing, tag, attributes = token[2], (token[3] or "").lower(), token[4]
        if token[1] or not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                text.append(" ")
            continue
        end_block()
        in_link = False
        if closing:
            depth = next((i for i in range(len(around) - 1, -1, -1) if around[i].tag == tag), None)
            if depth is not None:
                del around[depth:]
        # The tags of a head may be left out, and all it holds is void or hidden, so it is no element around others.
        elif tag not in VOID and tag != "head":
            if around and tag in CLOSES and CLOSES.get(around[-1].tag) == CLOSES[tag] or around and around[-1].tag == "p":
                around.pop()
            given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMES.finditer(attributes)} if attributes else {}
            label = given.pop("data-label", None)
            around.append(Element(tag, frozenset(NAME_PARTS.findall(" ".join(given.values()).lower())), label))
    if at < len(page):
        text.append(page[at:])
    end_block()
    return found

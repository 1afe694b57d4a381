"""Cutting HTML into its leaf blocks of text, in page order."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']+|"[^"]*"|'[^']*'|["'])*+)>|<[!?/][^>]*>""",
    re.IGNORECASE | re.DOTALL)
_CUT_OFF = re.compile(r"<[a-z/]", re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img input ins kbd label mark q s samp small span strong sub "
                   "sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when the next of their kind begins in the same container.
_SELF_ENDING = frozenset("p li dt dd tr td th option".split())

# Elements that may nest. A deeper one takes the place of the innermost, as in browsers, so unclosed tags cost no more than others.
MAX_DEPTH = 100


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: float


def leaf_blocks(page: str) -> list[Block]:
    """Blocks with text: the path of tags with their class, id and role words, the text, and its share in links.

    Scripts, styles and comments have no text. Character references are decoded
    and white space becomes single spaces. Unclosed tags end with their container.
    """
    blocks: list[Block] = []
    names: list[str] = []
    labels: list[str] = []
    parts: list[tuple[str, bool]] = []
    path: tuple[str, ...] = ()

    def close() -> None:
        text = " ".join(html.unescape("".join(p for p, _ in parts)).split())
        if text:
            size = sum(len(p) for p, _ in parts)
            blocks.append(Block(path, text, sum(len(p) for p, link in parts if link) / size))
        parts.clear()

    def add(text: str) -> None:
        nonlocal path
        if text:
            if not parts or not path:
                path = tuple(labels)
            parts.append((text, "a" in names))

    at, end = 0, page.rfind(">") + 1
    # No tag ends behind the last ">", so one that begins there is cut off and has no text.
    cut = _CUT_OFF.search(page, end)
    page = page[:cut.start()] if cut else page
    for token in _TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag == "br":
            add(" ")
            continue
        if tag not in INLINE:
            close()
        if tag in VOID:
            continue
        if token["end"]:
            if tag in names:
                keep = len(names) - 1 - names[::-1].index(tag)
                del names[keep:], labels[keep:]
            continue
        if tag in _SELF_ENDING and tag in names:
            last = len(names) - 1 - names[::-1].index(tag)
            if all(n in INLINE or n in _SELF_ENDING for n in names[last:]):
                del names[last:], labels[last:]
        words = [w for found in _NAMES.findall(token["attributes"]) for w in _WORD.findall("".join(found).lower())]
        del names[MAX_DEPTH - 1:], labels[MAX_DEPTH - 1:]
        names.append(tag)
        labels.append(" ".join([tag, *words]))
    add(page[at:])
    close()
    return blocks

"""Web pages as sequences of text blocks, each with the path of tags above it."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

#: The rest of a tag, as browsers read it: a quote opens a value only behind an equals sign, and a
#: value or tag that is never closed runs to the end of the page.
_REST = r"""(?:[^>=]|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|))*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/]){_REST}(?<=/)>"
    r"|<(script|style|noscript|template|title|textarea|svg)(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+(?:>|\Z)"
    rf"|<(/?)([a-zA-Z][\w:-]*+)({_REST})(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
#: Tags that don't end a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Open tags that are remembered at most; text below deeper ones belongs to the last.
DEEPEST = 512
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


@dataclass
class TextBlock:
    path: tuple[str, ...]
    text: str
    links: int


def read_blocks(page: str) -> list[TextBlock]:
    """Blocks of visible text in page order.

    A block ends where any tag opens or closes that isn't inline. Character
    references are decoded and white space becomes single spaces. Comments,
    scripts, styles, drawings and the page title are no text. Unclosed tags end with the
    tag around them, and an open paragraph with the next block.
    """
    blocks: list[TextBlock] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    texts: list[str] = []
    linked = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            blocks.append(TextBlock(tuple(n for _, names in stack for n in names), text, min(linked, len(text))))
        texts.clear()
        linked = 0

    for match in _MARKUP.finditer(page):
        if match.start() > at:
            texts.append(page[at:match.start()])
            if any(tag == "a" for tag, _ in stack):
                linked += match.start() - at
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close()
        elif tag == "br":
            texts.append(" ")
        if match[2]:
            opened = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if opened is not None:
                del stack[opened:]
        elif tag not in _VOID:
            if tag not in INLINE:
                paragraph = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == "p"), None)
                if paragraph is not None:
                    del stack[paragraph:]
            named = [w for groups in _NAMES.findall(match[4]) for w in _WORD.findall("".join(groups).lower())]
            if len(stack) < DEEPEST:
                stack.append((tag, (tag, *("." + w for w in named))))
    texts.append(page[at:])
    close()
    return blocks

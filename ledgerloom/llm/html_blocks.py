"""Leaf blocks of web pages: runs of text that no block-level tag interrupts.

Pages are read the way browsers read them: tags may be left open, cut off or
crossed, and scripts, styles and comments hold no text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

# Comments, declarations, then tags with quoted values; what is cut off at the end still counts.
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"
    r"|<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>?|</[^>]*>?",
    re.DOTALL,
)
NAMING = re.compile(r"(?<![^\s\"'/])(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
MARK = re.compile(r"data-main=\"([01])\"")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr input link meta param source track".split())
# Their content is no text of the page.
SKIPPED = frozenset("iframe math noembed noframes noscript object script style svg template textarea title xmp".split())
# An element ends the open one of these before it, within the nearest of the others.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
SECTIONS = frozenset("article aside body footer form header main nav section".split())


@dataclass(frozen=True)
class Element:
    """An open element, with what it and all elements around it say about a text."""

    tag: str
    section: str
    features: frozenset[str]
    names: frozenset[str] = frozenset()  # of the nearest element that has any
    main: bool | None = None  # only labelled pages say so

    def child(self, tag: str, attributes: str) -> Element:
        parts = [p.lower() for _, *v in NAMING.findall(attributes) for p in NAME_PARTS.findall("".join(v))]
        names = frozenset([f"nearest {p}" for p in parts] + [f"nearest {p[:4]}*" for p in parts]) or self.names
        around = [f"in {tag}", f"{self.section} {tag}", *(f"named {p}" for p in parts), *(f"named {p[:4]}*" for p in parts)]
        marked = MARK.search(attributes)
        main = marked[1] == "1" if marked else self.main
        return Element(tag, tag if tag in SECTIONS else self.section, self.features.union(around), names, main)


@dataclass(frozen=True)
class Block:
    text: str
    linked: int  # characters inside links
    element: Element


def leaf_blocks(html: str) -> list[Block]:
    """The blocks with text, in page order, character references decoded and white space made one blank."""
    stack = [Element("html", "html", frozenset())]
    blocks: list[Block] = []
    texts: list[str] = []
    linked, link = 0, 0  # depth of the stack where the open link began, or 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(texts).split())
        if text:
            blocks.append(Block(text, linked, stack[-1]))
        texts.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal link
        end_block()
        del stack[depth:]
        link = link if link <= len(stack) else 0

    at = 0
    while found := MARKUP.search(html, at):
        if found.start() > at:
            texts.append(unescape(html[at : found.start()]))
            linked += len(texts[-1]) if link else 0
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag == "br":
            texts.append(" ")
        elif tag == "a":
            link = 0 if found[1] else len(stack)
        elif tag in INLINE:
            pass
        elif found[1]:
            open_ones = [k for k, element in enumerate(stack) if element.tag == tag]
            end_block()
            if open_ones and tag not in ("html", "body"):
                close(open_ones[-1])
        elif tag in SKIPPED:
            if not (tag in ("svg", "math") and found[3].endswith("/")):
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
        else:
            end_block()
            if stack[-1].tag == "p":
                close(len(stack) - 1)
            same, within = SIBLINGS.get(tag, ((), ()))
            for depth in range(len(stack) - 1, 0, -1) if same else ():
                if stack[depth].tag in within:
                    break
                if stack[depth].tag in same:
                    close(depth)
                    break
            if tag not in EMPTY:
                stack.append(stack[-1].child(tag, found[3]))
    texts.append(unescape(html[at:]))
    linked += len(texts[-1]) if link else 0
    end_block()
    return blocks

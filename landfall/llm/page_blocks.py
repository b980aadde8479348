"""Web pages as a sequence of text blocks with the elements around them.

A small reader of HTML tags: it knows which elements start a new block, which end tags may be left
out, and whose content is no text. It never fails; broken markup gives the blocks it can find.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# A comment or declaration, a tag with quoted attributes, a tag cut off at the end, or text.
_PIECES = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)(?:>|\Z)|<[/a-zA-Z][^>]*+(?:>|\Z)|[^<]++|<""",
    re.DOTALL,
)
_MARKS = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")

# Formulas are read as part of their line; an annotation repeats one in another notation.
MATH = set(
    "annotation annotation-xml maction math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom "
    "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
INLINE = MATH | set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("annotation annotation-xml head iframe noscript object script style svg template textarea title".split())
RAW = set("iframe noscript script style textarea title".split())
# What may stand in a head; anything else ends it, as its end tag may be left out.
_IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
# An opening tag that ends open elements of these kinds, up to the nearest element that holds them.
_PARAGRAPH_ENDS = set(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul".split()
)
_SAME_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDERS = set("article aside blockquote body dl div footer form header main nav ol section table td th ul".split())


class Block(NamedTuple):
    """A block's text, how many of its characters stand in links, and the elements around it:
    tag names, and the words of their class, id and role."""

    text: str
    linked: int
    tags: tuple[str, ...]
    marks: frozenset[str]
    attributes: str


def read_blocks(html: str | None) -> list[Block]:
    """The page's blocks in order; white space is one space, character references are resolved."""
    blocks: list[Block] = []
    open_: list[tuple[str, frozenset[str], str]] = []
    parts: list[str] = []
    linked, links, hidden, at_char = 0, 0, 0, 0
    html = html or ""

    def finish() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            around = [e for e in open_ if e[0] not in INLINE]
            marks = frozenset().union(*(e[1] for e in open_))
            blocks.append(Block(text, linked, tuple(e[0] for e in around), marks, " ".join(e[2] for e in open_)))
        parts.clear()
        linked = 0

    def close(index: int) -> None:
        nonlocal hidden, links
        if any(e[0] not in INLINE for e in open_[index:]):
            finish()
        for name, _, _ in open_[index:]:
            hidden -= name in HIDDEN
            links -= name == "a"
        del open_[index:]

    while at_char < len(html):
        piece = _PIECES.match(html, at_char)
        name, at_char = piece[2], piece.end()
        if name is None:
            text = piece[0]
            if open_ and open_[-1][0] == "head" and text[0] != "<" and not text.isspace():
                close(len(open_) - 1)
            if not hidden and (text[0] != "<" or text == "<"):
                parts.append(text)
                linked += len(text) if links else 0
            continue
        name = name.lower()
        if piece[1]:
            at = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            if at is not None:
                close(at)
            continue
        if open_ and open_[-1][0] == "head" and name not in _IN_HEAD:
            close(len(open_) - 1)
        if name == "br":
            parts.append(" ")
            continue
        ends = {"p"} if name in _PARAGRAPH_ENDS else _SAME_ENDS.get(name, set())
        for i in range(len(open_) - 1, -1, -1) if ends else ():
            if open_[i][0] in ends:
                close(i)
                break
            if open_[i][0] in _HOLDERS:
                break
        if name not in INLINE:
            finish()
        closed = piece[3].endswith("/") and (name == "svg" or name in MATH)
        if name not in VOID and not closed:
            found = " ".join(next(filter(None, m.groups()), "") for m in _MARKS.finditer(piece[3])) if piece[3] else ""
            open_.append((name, frozenset(_WORDS.findall(found.lower())), piece[3]))
            hidden += name in HIDDEN
            links += name == "a"
            if name in RAW:  # up to its end tag everything is its content
                end = re.compile(f"</{name}", re.IGNORECASE).search(html, at_char)
                at_char = end.start() if end else len(html)
    finish()
    return blocks

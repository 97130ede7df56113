"""Split possibly malformed HTML into leaf text blocks, each with features describing its enclosing tags."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# Keywords in a class, id or role attribute that indicate an element's purpose.
HINTS = {
    "content": "article content entry main post story body text",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar",
    "header": "header masthead banner",
    "footer": "footer contentinfo copyright legal colophon",
    "sidebar": "sidebar side aside complementary widget related recommended popular share social tags",
    "notice": "cookie cookies consent notice alert popup modal dialog newsletter subscribe signup login",
    "advert": "ad ads advert adverts advertisement advertising promo sponsor sponsored",
    "comment": "comment comments reply replies discussion respond",
}
# Tags grouped by their role in a page. Each group is named after its first tag.
_TAG_GROUPS = """article, main, section, div, p, h1, h2 h3 h4 h5 h6, ul ol dl, li dt dd, table, td th, blockquote, pre,
    figure figcaption, header, footer address, nav menu, aside, form fieldset, button label, dialog"""
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong sub
    sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_TAG_TO_GROUP = {
    tag: group.split()[0] for group in _TAG_GROUPS.split(",") for tag in group.split()
}
_WORD_TO_HINT = {word: hint for hint, words in HINTS.items() for word in words.split()}
PATH_FEATURES = (
    *dict.fromkeys(_TAG_TO_GROUP.values()),
    *(f".{hint}" for hint in HINTS),
    "hidden",
    "article-header",
)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe|select|svg)(?=[\s/>])[^>]*+(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*+(\d{0,8})\d*")


def path_mask(*features: str) -> int:
    """Encode a set of :data:`PATH_FEATURES` as a bitmask."""
    return sum(1 << PATH_FEATURES.index(feature) for feature in set(features))


ARTICLE_MASK = path_mask("article", "main", ".content")
_HEADER_MASK = path_mask("header", ".header")
BOILERPLATE_MASK = path_mask(
    "header", "footer", "nav", "aside", "form", "button", "dialog", "hidden"
) | path_mask(*(f".{hint}" for hint in HINTS if hint != "content"))


class Block(NamedTuple):
    """Text between two block-level tags. ``closed`` and ``opened`` count elements since the previous block."""

    text: str
    path: int
    depth: int
    closed: int
    opened: int
    link_share: float


def split_blocks(page: str | None) -> list[Block]:
    """Return the non-blank blocks in page order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parts = _MARKUP.split(page or "")
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5], strict=False
    ):
        if text:
            parser.add_text(text)
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(parts[-1])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks the stack of open block-level elements. Inline elements count only if marked as boilerplate."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [("", 0)]
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._in_link, self._link_size = False, 0
        self._last_depth = self._shallowest = 1

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERLONG_REFERENCE.sub(_truncate_char_reference, text)
            )
        self._texts.append(text)
        self._link_size += self._in_link and len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        element_mask = _get_element_mask(tag, attributes)
        if tag == "br":
            self._texts.append(" ")
        elif tag not in _INLINE_TAGS:
            self.end_block()
            while self._stack[-1][0] == "p" or self._stack[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            if tag not in _VOID_TAGS:
                self._push(tag, element_mask)
        elif tag not in _VOID_TAGS and (
            element_mask & BOILERPLATE_MASK or self._open[tag]
        ):
            self.end_block()
            self._push(tag, element_mask)
        self._in_link |= tag == "a" and "href" in attributes.lower()

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open[tag]:
            self.end_block()
            while self._pop() != tag:
                continue
        elif tag not in _INLINE_TAGS:
            self.end_block()

    def end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            depth = len(self._stack)
            link_density = min(self._link_size / len(text), 1.0)
            closed = self._last_depth - self._shallowest
            opened = depth - self._shallowest
            self.blocks.append(
                Block(text, self._stack[-1][1], depth, closed, opened, link_density)
            )
            self._last_depth = self._shallowest = depth
        self._texts, self._link_size = [], 0

    def _push(self, tag: str, element_mask: int) -> None:
        parent_mask = self._stack[-1][1]
        if tag == "main":
            parent_mask &= ~BOILERPLATE_MASK
        if self._open["article"] and element_mask & _HEADER_MASK:
            element_mask = element_mask & ~_HEADER_MASK | path_mask("article-header")
        self._stack.append((tag, parent_mask | element_mask))
        self._open[tag] += 1

    def _pop(self) -> str:
        tag, _ = self._stack.pop()
        self._open[tag] -= 1
        self._shallowest = min(self._shallowest, len(self._stack))
        return tag


def _truncate_char_reference(match: re.Match) -> str:
    """Truncate a numeric reference to avoid Python's integer parsing limit. Eight digits already exceed Unicode."""
    return f"&#0{match[1]}" if len(match[0]) > 2 else match[0]


def _get_element_mask(tag: str, attributes: str) -> int:
    return (
        _cached_element_mask(tag, attributes)
        if len(attributes) < 200
        else _compute_element_mask(tag, attributes)
    )


def _compute_element_mask(tag: str, attributes: str) -> int:
    """Return the bitmask of path features for one element.

    Attributes on ``html`` and ``body`` are ignored because they say nothing about individual blocks.
    """
    features = [_TAG_TO_GROUP[tag]] if tag in _TAG_TO_GROUP else []
    for name, value in (
        () if tag in ("html", "body") else _ATTRIBUTE.findall(attributes)
    ):
        name = name.lower()
        if name in ("class", "id", "role"):
            features += [
                f".{_WORD_TO_HINT[word]}"
                for word in map(str.lower, _NAME_PART.findall(value))
                if word in _WORD_TO_HINT
            ]
        elif name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            features.append("hidden")
    return path_mask(*features)


_cached_element_mask = lru_cache(maxsize=1 << 14)(_compute_element_mask)

"""Synthetic training pages for the block labeller: real paragraphs placed in random layouts with known labels.

Pages labelled from semantic markup cannot teach the model to handle pages without it. These layouts identify their
sections by tag, by class name or not at all. In the last case, only structure and context distinguish the sections.
"""

from __future__ import annotations

import html
import random
from collections.abc import Sequence

from shoptrail.llm.html_blocks import HINTS, Block, split_blocks

# The semantic HTML tag and typical phrases for each section type.
_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}
_PHRASES = {
    "menu": (
        "Home",
        "About",
        "Contact",
        "News",
        "Log in",
        "Next",
        "Share",
        "Privacy",
        "Terms",
    ),
    "footer": ("©", "Copyright", "All rights reserved.", "Powered by"),
    "sidebar": ("Related", "Popular posts", "Read more", "Archive"),
    "notice": ("We use cookies.", "Accept", "Subscribe to our newsletter", "Sign up"),
    "advert": ("Advertisement", "Sponsored", "Buy now"),
    "comment": ("Comments", "Reply", "says:", "wrote:", "Leave a comment"),
}
_ARTICLE_EXTRAS = (
    "h2",
    "h2",
    "pre",
    "blockquote>p",
    "figure>figcaption",
    "ul>li",
    "table>td",
)
# Private-use sentinel that marks article blocks, so their labels can be recovered after parsing.
_ARTICLE_MARK = "\ue000"


def generate_synthetic_page(
    paragraphs: Sequence[str], seed: int
) -> tuple[list[Block], list[bool]]:
    """Generate a random page from ``paragraphs`` and return its blocks and labels (true for article blocks)."""
    blocks = split_blocks(_LayoutGenerator(paragraphs or _PHRASES["menu"], seed).page())
    labels = [_ARTICLE_MARK in block.text for block in blocks]
    return [
        block._replace(text=block.text.replace(_ARTICLE_MARK, "")) for block in blocks
    ], labels


class _LayoutGenerator:
    def __init__(self, paragraphs: Sequence[str], seed: int) -> None:
        self._paragraphs = paragraphs
        self._random = random.Random(seed)
        self._marked = self._chance(0.7)
        self._names_article = self._marked and self._chance(0.85)
        self._tag_share = self._random.choice((0.0, 0.7, 1.0))
        self._unnamed_share = 0.0

    def page(self) -> str:
        if self._chance(0.08):
            return self._wrap(
                self._random.choice(("", "p", "body")),
                _ARTICLE_MARK + self._words(1, 40),
            )
        after_article = self._some(
            0.4, self._comments, self._sidebar, self._form, self._advert
        )
        columns = [
            self._some(0.25, self._sidebar),
            self._article() + after_article,
            self._some(0.3, self._sidebar),
        ]
        if self._chance(0.15):
            content = f"<table><tr>{''.join(f'<td>{column}</td>' for column in columns)}</tr></table>"
        else:
            wrappers = (
                ("", "div", "main", "div id=content") if self._marked else ("", "div")
            )
            content = self._wrap(self._random.choice(wrappers), "".join(columns))
        # If the markup identifies the article, the surrounding sections can omit their own semantic markup.
        self._unnamed_share = 0.4 * self._names_article
        before_content = self._some(
            self._random.choice((0.3, 0.7)),
            self._header,
            self._menu,
            self._notice,
            self._advert,
        )
        page = (
            before_content
            + content
            + self._some(0.85, self._footer)
            + self._some(0.2, self._notice)
        )
        page = self._wrap("div", page) if self._chance(0.4) else page
        return (
            self._wrap("html", self._wrap("body", page)) if self._chance(0.8) else page
        )

    def _article(self) -> str:
        title = self._wrap(
            self._random.choice(("h1", "h1", "h2")), _ARTICLE_MARK + self._words(1, 12)
        )
        parts = [title] * self._chance(0.9)
        paragraph_tag = self._random.choice(("p", "p", "p", "div"))
        for _ in range(self._random.choice((1, 2, 3, 5, 8, 14))):
            parts.append(
                self._wrap(paragraph_tag, self._paragraph())
                if self._chance(0.82)
                else self._article_extra()
            )
            if self._marked and self._chance(0.12):
                parts.append(
                    self._random.choice(
                        (self._advert, self._sidebar, self._form, self._notice)
                    )()
                )
        if not self._marked:
            return self._wrap(self._random.choice(("div", "div", "")), "".join(parts))
        parts.append(self._some(0.12, self._comments, self._footer, self._menu))
        if not self._names_article:
            return self._wrap("div", "".join(parts))
        if self._chance(0.1):
            return self._wrap("main", "".join(parts))
        if self._chance(0.15):
            return self._wrap(
                "article",
                self._wrap("header", parts[0])
                + self._wrap("section", "".join(parts[1:])),
            )
        return self._part("content", "".join(parts))

    def _paragraph(self) -> str:
        text = self._prose() if self._chance(0.7) else self._words(8, 60)
        return _ARTICLE_MARK + text + (f" {self._link()}" if self._chance(0.2) else "")

    def _article_extra(self) -> str:
        outer_tag, _, inner_tag = self._random.choice(_ARTICLE_EXTRAS).rpartition(">")
        count = self._random.randint(2, 4) if inner_tag in ("li", "td") else 1
        link = "a href=/" if self._names_article and self._chance(0.3) else ""
        items = (
            self._wrap(inner_tag, self._wrap(link, _ARTICLE_MARK + self._words(1, 14)))
            for _ in range(count)
        )
        return self._wrap(outer_tag, "".join(items))

    def _header(self) -> str:
        tag = self._random.choice(("h1", "div", "p"))
        site_name = self._wrap(
            tag, self._link() if self._chance(0.5) else self._words(1, 4)
        )
        return self._part("header", site_name + self._some(0.3, self._menu))

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _sidebar(self) -> str:
        teaser = self._wrap("p", self._text("sidebar")) if self._chance(0.5) else ""
        links = self._links(8) if self._chance(0.8) or not self._marked else ""
        return self._part(
            "sidebar",
            self._wrap("h3", self._phrase("sidebar")) * self._chance(0.7)
            + teaser
            + links,
        )

    def _notice(self) -> str:
        text = self._wrap(self._random.choice(("", "p")), self._text("notice"))
        if self._marked and self._chance(0.25):
            return self._wrap(
                self._random.choice(("dialog", "div hidden", "button")), text
            )
        return self._part(
            "notice",
            text + self._wrap("button", self._phrase("notice")) * self._chance(0.5),
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._wrap(
                self._random.choice(("", "", "p", "a href=/")), self._text("advert")
            ),
        )

    def _form(self) -> str:
        label = self._wrap(
            self._random.choice(("label", "p", "")), self._text("notice")
        )
        return self._wrap(
            "form", f"{label}<input>{self._wrap('button', self._words(1, 2))}"
        )

    def _comments(self) -> str:
        entry_tag = self._random.choice(
            ("div", "li", "article" if self._marked else "div")
        )
        show_author = self._chance(0.6)
        entries = [self._wrap("h3", self._phrase("comment"))] * self._chance(0.7)
        for _ in range(self._random.randint(1, 4)):
            author = self._wrap("div", f"{self._link()} {self._phrase('comment')}") * (
                show_author or not self._marked
            )
            entries.append(
                self._wrap(entry_tag, author + self._wrap("p", self._prose()))
            )
        return self._part("comment", "".join(entries))

    def _footer(self) -> str:
        text = self._wrap(self._random.choice(("", "p")), self._text("footer"))
        return self._part("footer", self._links(2) * self._chance(0.4) + text)

    def _part(self, kind: str, inner_html: str) -> str:
        if not self._marked or self._chance(self._unnamed_share):
            return self._wrap("div", inner_html)
        if kind in _TAGS and self._chance(self._tag_share):
            return self._wrap(_TAGS[kind], inner_html)
        return self._wrap(
            f"{self._random.choice(('div', 'div', 'section'))} class={HINTS[kind].split()[0]}",
            inner_html,
        )

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(2, 6))]
        if self._chance(0.6):
            return self._wrap("ul", "<li>" + "<li>".join(links))
        return self._wrap("div", " | ".join(links))

    def _link(self, max_words: int = 3) -> str:
        return self._wrap(
            "a href=/",
            self._phrase("menu") if self._chance(0.3) else self._words(1, max_words),
        )

    def _text(self, kind: str) -> str:
        """Generate boilerplate text, which may look like article text if the page uses semantic markup."""
        if self._marked and self._chance(0.4):
            return self._prose()
        return f"{self._phrase(kind)} {self._words(1, 16)}"

    def _prose(self) -> str:
        return html.escape(self._random.choice(self._paragraphs))

    def _phrase(self, kind: str) -> str:
        return (
            self._random.choice(_PHRASES[kind])
            if self._chance(0.6)
            else self._words(1, 2)
        )

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        words = []
        while len(words) < count:
            words += self._random.choice(self._paragraphs).split()
        return html.escape(" ".join(words[:count]))

    def _some(self, probability: float, *builders) -> str:
        return "".join(
            build()
            for build in self._random.sample(builders, len(builders))
            if self._chance(probability)
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    @staticmethod
    def _wrap(element: str, inner_html: str) -> str:
        return (
            f"<{element}>{inner_html}</{element.split()[0]}>" if element else inner_html
        )

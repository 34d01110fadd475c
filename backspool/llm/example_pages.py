"""Synthetic HTML pages with known main text, used to train the default block classifier.

Each page is assembled from common components in one of four markup styles: semantic elements,
descriptive class names, generic divs, or a mix that includes misleading names. The words are filler,
since the classifier only counts them.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterator

# Maps each page part to its semantic element, if any, and its typical class name.
_PAGE_PARTS = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": (None, "cookie-notice"),
    "advert": (None, "ad"),
    "main": ("main", "content"),
    "article": ("article", "post"),
    "related": ("aside", "related"),
    "comments": (None, "comments"),
    "sidebar": ("aside", "sidebar"),
    "footer": ("footer", "footer"),
}
_MARKUP_STYLES = ("elements", "classes", "anonymous", "misleading")
# Class names and ids that look like boilerplate but are used for article wrappers and article sections.
_WRAPPER_NAMES = ("sidebar-right", "page-with-menu", "below-header", "search-result")
_SECTION_NAMES = ("social-effects", "discussion", "related-studies", "consent")


def example_pages(n_pages: int = 2000, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield synthetic (page HTML, main text) pairs."""
    for page_index, style in zip(range(n_pages), itertools.cycle(_MARKUP_STYLES)):
        writer = _PageWriter(style, random.Random(f"{seed} {page_index}"))
        yield writer.page(), "\n".join(writer.main_text)


class _PageWriter:
    def __init__(self, style: str, rng: random.Random) -> None:
        self.style, self.dice = style, rng
        self.main_text: list[str] = []
        # Very short articles can only be identified by their markup, so pages with generic divs never have one.
        is_short = style in ("elements", "classes") and rng.random() < 0.4
        self._paragraph_sizes = (
            [(1, 3), (1, 10)] if is_short else [(1, 6), (5, 30), (20, 70), (40, 160)]
        )
        self._fillers = (f"w{i}" for i in itertools.count())

    def page(self) -> str:
        layout_draw = self.dice.random()
        if layout_draw < 0.04:
            return self._kept(1, 300)
        if layout_draw < 0.14 and self.style == "elements":
            return self._part("menu", self._links(1, 2)) + self._part(
                "footer", self._remark()
            )
        article = self._part("article", self._article())
        if layout_draw > 0.9:
            return self._wrapped(article)
        header = self._maybe(self._part("header", f"<div>{self._words(1, 8)}</div>"))
        header += self._part("menu", self._links(1, 2))
        header += self._maybe(
            self._part("notice", f"<p>{self._words(8, 30)} {self._link(1, 3)}</p>")
        )
        main = self._maybe(self._advert()) + article
        main += self._maybe(
            self._part("related", f"<h3>{self._words(1, 3)}</h3>{self._links(4, 10)}")
        )
        main += self._maybe(self._part("comments", self._comments()))
        sidebar = map(
            self._maybe,
            [
                f"<h3>{self._words(1, 3)}</h3>",
                f"<p>{self._remark()}</p>",
                self._links(1, 6),
            ],
        )
        footer = f"<p>{self._remark()}</p>{self._maybe(self._links(1, 3))}"
        content = self._part("main", main) if self.dice.random() < 0.5 else main
        content = self._wrapped(content + self._part("sidebar", "".join(sidebar)))
        return f"<html><body>{header}{content}{self._maybe(self._advert())}{self._part('footer', footer)}</body></html>"

    def _wrapped(self, content: str) -> str:
        class_name = (
            self._maybe(self.dice.choice(_WRAPPER_NAMES))
            if self.style == "misleading"
            else ""
        )
        return f'<div class="{class_name}">{content}</div>'

    def _article(self) -> str:
        title_tag = self.dice.choice(["h1", "h1", "h2"])
        parts = [f"<{title_tag}>{self._kept(1, 14)}</{title_tag}>"]
        if self.dice.random() < 0.2:
            parts = ["<div>", *parts, "</div>"]
        paragraph_tag = "div" if self.dice.random() < 0.15 else "p"
        for _ in range(self.dice.choice([1, 2, 4, 6, 9, 14])):
            parts.append(f"<{paragraph_tag}>{self._paragraph()}</{paragraph_tag}>")
            extra_draw = self.dice.random()
            if extra_draw < 0.12:
                parts.append(f"<h2>{self._kept(1, 8)}</h2>")
            elif extra_draw < 0.2:
                parts.append(
                    f"<ul>{''.join(f'<li>{self._kept(1, 12)}</li>' for _ in range(3))}</ul>"
                )
            elif extra_draw < 0.26 and self.style != "anonymous":
                parts.append(self._part("advert", self._words(3, 20)))
            elif extra_draw < 0.3:
                parts.append(f"<div>{self._links(1, 8)}</div>")
        if self.style == "misleading":
            for name in self.dice.sample(_SECTION_NAMES, self.dice.randint(0, 2)):
                parts.append(
                    f'<section id="{self._maybe(name)}"><h2>{self._kept(1, 4)}</h2>'
                )
                parts += [
                    *(
                        f"<p>{self._paragraph()}</p>"
                        for _ in range(self.dice.randint(1, 3))
                    ),
                    "</section>",
                ]
            boilerplate = self.dice.choice(
                [self._comments(), self._links(1, 8), self._words(1, 4), "", ""]
            )
            parts.append(
                f'<div class="{self.dice.choice(_SECTION_NAMES)}">{boilerplate}</div>'
            )
        return "".join(parts)

    def _paragraph(self) -> str:
        words = self._kept(*self.dice.choice(self._paragraph_sizes)).split()
        n_linked = (
            self.dice.randint(0, min(len(words) // 2, 8))
            if self.dice.random() < 0.3
            else 0
        )
        return f'<a href="/more">{" ".join(words[:n_linked])}</a> {" ".join(words[n_linked:])}'

    def _comments(self) -> str:
        bylines = (
            f"{self._link(1, 2)} {self._words(1, 4)}"
            for _ in range(self.dice.randint(1, 5))
        )
        tag = (
            "article"
            if self.style == "elements" and self.dice.random() < 0.5
            else "div"
        )
        comments = (
            f"<{tag}><div>{byline}</div><p>{self._remark()}</p></{tag}>"
            for byline in bylines
        )
        if self.style in ("elements", "classes") and self.dice.random() < 0.4:
            return f"<{tag}><p>{self._remark()}</p></{tag}>"
        return f"<h3>{self._words(1, 3)}</h3>{''.join(comments)}"

    def _remark(self) -> str:
        return self._words(3, self.dice.choice([20, 40, 150]))

    def _advert(self) -> str:
        content = f"{self._words(1, self.dice.choice([25, 80]))} {self._maybe(self._link(1, 4))}"
        return (
            self._part("advert", content)
            if self.dice.random() < 0.6
            else f"<div>{content}</div>"
        )

    def _part(self, part: str, content: str) -> str:
        tag, class_name = _PAGE_PARTS[part]
        style = (
            self.dice.choice(_MARKUP_STYLES)
            if self.style == "misleading"
            else self.style
        )
        if style == "elements" and tag:
            return f"<{tag}>{content}</{tag}>"
        return f'<div class="{"box" if style == "anonymous" else class_name}">{content}</div>'

    def _links(self, min_len: int, max_len: int) -> str:
        return f"<ul>{''.join(f'<li>{self._link(min_len, max_len)}</li>' for _ in range(self.dice.randint(2, 6)))}</ul>"

    def _link(self, min_len: int, max_len: int) -> str:
        return f'<a href="/other">{self._words(min_len, max_len)}</a>'

    def _kept(self, min_len: int, max_len: int) -> str:
        self.main_text.append(self._words(min_len, max_len))
        return self.main_text[-1]

    def _words(self, min_len: int, max_len: int) -> str:
        return " ".join(
            itertools.islice(self._fillers, self.dice.randint(min_len, max_len))
        )

    def _maybe(self, content: str) -> str:
        return content if self.dice.random() < 0.5 else ""

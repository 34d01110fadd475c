"""Parse HTML into a flat sequence of text blocks, tolerating malformed markup."""

from __future__ import annotations

import enum
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Elements that do not interrupt a line of text; any other element starts and ends a block.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby
    s samp small source span strike strong sub sup time tt u var wbr""".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_TAGS = "script style title textarea iframe noscript noembed noframes".split()
# Elements whose content is parsed as markup but excluded from the page text.
_IGNORED_TAGS = frozenset(
    "template svg canvas object audio video select datalist button".split()
)
# Maps elements with optional end tags to the start tags that implicitly close them. Any block closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
} | dict.fromkeys(("td", "th"), {"td", "th", "tr"})
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset("p blockquote pre li dd dt td th caption figcaption".split())
_NON_CONTAINER_TAGS = (
    _HEADING_TAGS
    | _PROSE_TAGS
    | frozenset("ul ol dl table thead tbody tfoot tr figure hgroup".split())
)

# Tags, and keywords in class, id and role attributes, that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("nav aside footer header menu dialog".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adv advert adverts advertisement sponsor sponsored promo banner masthead header footer contentinfo
    nav navbar menu breadcrumb breadcrumbs pagination pager toolbar sidebar aside complementary widget cookie
    gdpr modal popup dialog newsletter subscribe signup login comment comments reply replies""".split()
)
# Keywords that are as likely to label an article section as boilerplate.
_AMBIGUOUS_WORDS = frozenset(
    """advertising navigation search related recommended share sharing social cookies consent notice alert
    copyright disclaimer discussion""".split()
)
_ARTICLE_WORDS = frozenset("article post entry story".split())
_MAIN_WORDS = frozenset("main content".split())
_HINT_TAGS = _IGNORED_TAGS | _BOILERPLATE_TAGS | {"article", "main", "form"}
_HINT_ATTRIBUTE = re.compile("class|id|role|style|hidden", re.IGNORECASE)

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
         |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
         |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's own role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<![\w-])(?:has|with|no|tag|category)[-_]\S*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python raises on parsing integers with thousands of digits, and values this large are not valid code points anyway.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Region(enum.IntEnum):
    """The strongest content region indicated by any enclosing element."""

    UNSEEN = -1
    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


class BoilerplateEvidence(enum.IntEnum):
    """How strongly an element's markup indicates boilerplate."""

    NONE = 0
    DOUBTFUL_NAME = 1
    NAME = 2
    TAG = 3


@dataclass(frozen=True, eq=False)
class BoilerplateHint:
    """An element marked as boilerplate, linked to its nearest such ancestor. It may still wrap the article."""

    evidence: BoilerplateEvidence = BoilerplateEvidence.NONE
    within: BoilerplateHint | None = None


class TextBlock(NamedTuple):
    """A block of visible text and its classification features.

    ``container`` identifies the nearest enclosing block element other than a heading, paragraph, list, table
    or similar. ``heading`` is 6 for an h1, down to 1 for an h6, and 0 for any other block.
    """

    text: str
    n_words: int
    link_density: float
    region: Region
    hint: BoilerplateHint
    heading: int
    is_prose: bool
    container: int


class _Element(NamedTuple):
    name: str
    block: str
    region: Region
    hint: BoilerplateHint
    in_link: bool
    container: int


def extract_text_blocks(page: str) -> list[TextBlock]:
    """Extract the visible text between block-level tags, decoding character references and collapsing whitespace."""
    blocks, runs = [], []
    for text, element in _iter_text_runs(page):
        if text is not None:
            runs.append(
                (
                    (
                        html.unescape(_OVERSIZED_CHAR_REFERENCE.sub("�", text))
                        if "&" in text
                        else text
                    ),
                    element,
                )
            )
        elif runs:
            if words := "".join(run_text for run_text, _ in runs).split():
                blocks.append(_block(words, runs))
            runs = []
    return blocks


def _block(words: list[str], runs: list[tuple[str, _Element]]) -> TextBlock:
    n_linked = sum(
        len(run_text.split()) for run_text, element in runs if element.in_link
    )
    _, element = max(runs, key=lambda run: len(run[0].strip()))
    return TextBlock(
        text=" ".join(words),
        n_words=len(words),
        link_density=min(n_linked / len(words), 1),
        region=element.region,
        hint=element.hint,
        heading=7 - int(element.block[1]) if element.block in _HEADING_TAGS else 0,
        is_prose=element.block in _PROSE_TAGS,
        container=element.container,
    )


def _iter_text_runs(page: str) -> Iterator[tuple[str | None, _Element]]:
    """Yield each run of visible text with its parent element. A text of None marks a block boundary."""
    elements, position = _OpenElements(), 0
    while position < len(page):
        tag = _MARKUP.search(page, position)
        parent = elements.stack[-1]
        start, end = tag.span() if tag else (len(page), len(page))
        is_visible = parent.region != Region.UNSEEN
        if is_visible and start > position:
            yield page[position:start], parent
        position = end
        if not (tag and tag[2]):
            continue
        is_end_tag, name = bool(tag[1]), tag[2].lower()
        if name in _RAW_TEXT_END_PATTERNS:
            position = (
                end
                if is_end_tag
                else _RAW_TEXT_END_PATTERNS[name].search(page, end).end()
            )
            continue
        if is_visible and name not in _INLINE_TAGS and name not in _IGNORED_TAGS:
            yield " " if name == "br" else None, parent
        if is_end_tag:
            elements.close(name)
        elif name != "br":
            elements.open(name, tag[3], end)
    yield None, elements.stack[-1]


class _OpenElements:
    """Stack of open elements at the current position, applying implied end tags as a browser would."""

    def __init__(self) -> None:
        self.stack = [_Element("", "", Region.UNMARKED, BoilerplateHint(), False, -1)]
        self._n_open: Counter[str] = Counter()

    def open(self, name: str, attributes: str, position: int) -> None:
        is_block = name not in _INLINE_TAGS and name not in _IGNORED_TAGS
        while is_block and (
            self.stack[-1].block == "p"
            or name in _IMPLIED_END_TAGS.get(self.stack[-1].block, ())
        ):
            self.close(self.stack[-1].block)
        if (
            name in _VOID_TAGS
            or attributes == "/"
            or attributes.endswith(('"/', "'/", " /"))
        ):
            return
        parent = self.stack[-1]
        in_link = parent.in_link or (name == "a" and "href" in attributes.lower())
        container = (
            position
            if is_block and name not in _NON_CONTAINER_TAGS
            else parent.container
        )
        region, evidence = _classify_element(parent.region, name, attributes)
        hint = BoilerplateHint(evidence, parent.hint) if evidence else parent.hint
        self.stack.append(
            _Element(
                name,
                name if is_block else parent.block,
                region,
                hint,
                in_link,
                container,
            )
        )
        self._n_open[name] += 1

    def close(self, name: str) -> None:
        # A misnested inline end tag does not close blocks opened after its start tag.
        if not self._n_open[name] or (
            name in _INLINE_TAGS
            and name != "a"
            and self.stack[-1].name not in _INLINE_TAGS
        ):
            return
        closed = None
        while closed != name:
            closed = self.stack.pop().name
            self._n_open[closed] -= 1


def _classify_element(
    parent_region: Region, name: str, attributes: str
) -> tuple[Region, BoilerplateEvidence]:
    if name not in _HINT_TAGS and not _HINT_ATTRIBUTE.search(attributes):
        return parent_region, BoilerplateEvidence.NONE
    attrs = {key.lower(): value for key, value in _ATTRIBUTE.findall(attributes)}
    is_hidden = "hidden" in attrs or _INVISIBLE_STYLE.search(attrs.get("style", ""))
    if parent_region == Region.UNSEEN or name in _IGNORED_TAGS or is_hidden:
        return Region.UNSEEN, BoilerplateEvidence.NONE
    labels = (
        ""
        if name in ("html", "body", "main")
        else " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    )
    words = {
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", labels))
    }
    if parent_region == Region.ARTICLE:
        # A header inside an article contains its title, so it is not boilerplate.
        name = "div" if name == "header" else name
        words = words - {"header"}
    if name in _BOILERPLATE_TAGS:
        return parent_region, BoilerplateEvidence.TAG
    if name == "form" or words & _BOILERPLATE_WORDS:
        return parent_region, BoilerplateEvidence.NAME
    if words & _AMBIGUOUS_WORDS:
        return parent_region, BoilerplateEvidence.DOUBTFUL_NAME
    if name == "article" or words & _ARTICLE_WORDS:
        return Region.ARTICLE, BoilerplateEvidence.NONE
    return (
        max(parent_region, Region.MAIN)
        if name == "main" or words & _MAIN_WORDS
        else parent_region
    ), BoilerplateEvidence.NONE

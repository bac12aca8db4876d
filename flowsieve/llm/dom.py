"""Parse possibly malformed HTML into text blocks and a DOM outline, and align pairs of outlines."""

from __future__ import annotations

import functools
import itertools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

PAGE, MAIN, ARTICLE = range(3)
"""Block scopes, ordered by how specifically the markup identifies the block as main content."""

# HTML elements by their role in a page.
_CONTAINER_TAGS = frozenset("article center details div main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    "address aside blockquote caption dd dialog dl dt fieldset figcaption figure footer form".split(),
    "h1 h2 h3 h4 h5 h6 header hr li menu nav ol p pre summary table th tr ul".split(),
)
_WRAPPER_TAGS = frozenset("article div form".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form iframe menu nav noscript script select style svg template textarea title".split()
)
# Open elements that each start tag implicitly closes. Every block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer gdpr masthead menu nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar sponsor sponsored subscribe""".split()
)
# A class such as has-sidebar or tag-cookies describes an element's context or topic, not its role.
_MODIFIER_WORDS = frozenset("category has no tag with".split())
# Words that mark a page header, whose heading is the site name rather than an article title.
_HEADER_WORDS = frozenset("banner header masthead nav navbar".split())
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Elements nested deeper than this keep their text but share an ancestor's node, which bounds recursion depth.
_MAX_DEPTH = 64

Outline = tuple[str, tuple["Outline", ...]]
"""A (label, children) tree in which siblings of the same kind, such as paragraphs, collapse into one node."""


class TextBlock(NamedTuple):
    """A run of text between block-level tags."""

    place: int
    """The preorder index of the block's node in the page outline."""
    text: str
    is_link: bool
    is_headline: bool
    scope: int


@dataclass(eq=False)
class _Node:
    label: str
    depth: int = 0
    children: list[_Node] = field(default_factory=list)
    place: int = 0

    def kind(self) -> tuple:
        """Return the key for grouping siblings. Unnamed containers are distinguished by their child labels."""
        return self.label, (
            frozenset(child.label for child in self.children)
            if self.label in ("div", "td")
            else None
        )


class _OpenElement(NamedTuple):
    tag: str
    node: _Node
    is_furniture: bool
    in_link: bool
    in_main: bool
    article: int
    """The sequence number of the innermost article element, or 0 if there is none."""
    block_at: int
    """The stack index of the innermost block-level element."""
    doubtful: tuple[int, ...]
    """The sequence numbers of enclosing elements that look like boilerplate but may wrap the whole page."""

    @property
    def is_headline(self) -> bool:
        return self.node.label.startswith("h1")


@functools.lru_cache(maxsize=4096)
def _extract_role_words(names: str) -> frozenset[str]:
    hyphenated = re.sub("(?<=[a-z])(?=[A-Z][a-z])", "-", names).lower()
    word_lists = (re.findall("[a-z]+", name) for name in hyphenated.split())
    return frozenset(
        word
        for words in word_lists
        if _MODIFIER_WORDS.isdisjoint(words)
        for word in words
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _INVISIBLE_STYLE.search(style))


class _PageParser(HTMLParser):
    def __init__(self, spared: tuple[int, ...] = ()) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Node("")
        self.blocks: list[tuple[_OpenElement, str, bool]] = []
        self.around_headline: tuple[int, ...] = ()
        """The suspected boilerplate wrappers of the first headline that has any."""
        self._spared, self._elements = spared, 0
        self._stack = [_OpenElement("", self.root, False, False, False, 0, 0, ())]
        self._open_tags: Counter[tuple[str, int]] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def read(self, html: str) -> _PageParser:
        self.feed(html)
        self.close()
        self.end_block()
        return self

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (index := self._stack[-1].block_at) and self._stack[index].tag in {
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            }:
                self._close_from(index)
        elif tag == "br":
            self._pieces.append(" ")
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._open_tags[self._reach(tag, self._stack[-1].block_at)]:
            self._close_from(
                next(
                    i
                    for i in reversed(range(len(self._stack)))
                    if self._stack[i].tag == tag
                )
            )

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_furniture:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) * self._stack[-1].in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The standard parser would raise."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                (self._stack[-1], text, 2 * self._link_chars > len(text))
            )
        self._pieces, self._link_chars = [], 0

    @staticmethod
    def _reach(tag: str, block_index: int) -> tuple[str, int]:
        """Return the key for matching an end tag. An inline element can only be closed within its own block."""
        return tag, 0 if tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS else block_index

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._stack[-1]
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        self._elements += 1
        words = _extract_role_words(names)
        is_main = tag == "main" or attributes.get("role") == "main"
        has_boilerplate_hint = self._elements not in self._spared and (
            tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_WORDS.isdisjoint(words)
            or (
                not parent.in_main
                and not parent.article
                and (tag == "header" or "header" in words)
            )
        )
        is_boilerplate = not is_main and (
            parent.is_furniture or has_boilerplate_hint or _is_hidden(attributes)
        )
        wrapper_ids = parent.doubtful
        if (
            has_boilerplate_hint
            and tag in _WRAPPER_TAGS
            and _HEADER_WORDS.isdisjoint(words)
            and len(wrapper_ids) < _MAX_DEPTH
        ):
            wrapper_ids = (*wrapper_ids, self._elements)
        if tag == "h1":
            self.around_headline = self.around_headline or wrapper_ids
        node = parent.node
        block_index = len(self._stack) if tag in _BLOCK_TAGS else parent.block_at
        if tag in _BLOCK_TAGS and not is_boilerplate and node.depth < _MAX_DEPTH:
            node = _Node(
                ":".join([tag, *re.findall("[A-Za-z_-]+", names)[:1]]), node.depth + 1
            )
            parent.node.children.append(node)
        in_link = parent.in_link or "href" in attributes
        in_main = parent.in_main or is_main
        article_id = self._elements if tag == "article" else parent.article
        self._stack.append(
            _OpenElement(
                tag,
                node,
                is_boilerplate,
                in_link,
                in_main,
                article_id,
                block_index,
                wrapper_ids,
            )
        )
        self._open_tags[self._reach(tag, block_index)] += 1

    def _close_from(self, index: int) -> None:
        self._open_tags.subtract(
            self._reach(element.tag, element.block_at)
            for element in self._stack[index:]
        )
        del self._stack[index:]


def _build_outline(nodes: list[_Node], preorder_indices: Iterator[int]) -> Outline:
    index = next(preorder_indices)
    children_by_kind = {}
    for node in nodes:
        node.place = index
        for child in node.children:
            children_by_kind.setdefault(child.kind(), []).append(child)
    return nodes[0].label, tuple(
        _build_outline(group, preorder_indices) for group in children_by_kind.values()
    )


def _find_main_articles(elements: list[_OpenElement]) -> set[int]:
    """Return the articles with a headline and body text, or the only article. Others are teasers or comments."""
    with_headline = {element.article for element in elements if element.is_headline} - {
        0
    }
    with_body = {element.article for element in elements if not element.is_headline} - {
        0
    }
    return (
        with_headline & with_body
        if len(with_headline | with_body) > 1
        else with_headline | with_body
    )


def parse_page(html: str) -> tuple[Outline, list[TextBlock]]:
    """Return a page's outline and its text blocks in order, excluding elements marked as boilerplate.

    If only links remain, reparse with any form or misleading class around the headline treated as plain layout.
    """
    page = _PageParser().read(html)
    if page.around_headline and all(is_link for _, _, is_link in page.blocks):
        page = _PageParser(spared=page.around_headline).read(html)
    outline = _build_outline([page.root], itertools.count())
    articles = _find_main_articles([element for element, _, _ in page.blocks])

    def get_scope(element: _OpenElement) -> int:
        return (
            ARTICLE
            if element.article in articles
            else MAIN if element.in_main else PAGE
        )

    return outline, [
        TextBlock(
            element.node.place, text, is_link, element.is_headline, get_scope(element)
        )
        for element, text, is_link in page.blocks
    ]


@functools.lru_cache(maxsize=4096)
def simple_tree_matching(ours: Outline, theirs: Outline) -> tuple[int, dict[int, int]]:
    """Return the maximum ordered matching size and matched child indices for two trees with equal roots."""
    left, right = ours[1], theirs[1]
    scores = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, child in enumerate(left, 1):
        for j, other in enumerate(right, 1):
            match_score = (
                scores[i - 1][j - 1] + simple_tree_matching(child, other)[0]
                if child[0] == other[0]
                else 0
            )
            scores[i][j] = max(match_score, scores[i - 1][j], scores[i][j - 1])
    matches, i, j = {}, len(left), len(right)
    while i and j:
        if scores[i][j] == scores[i - 1][j]:
            i -= 1
        elif scores[i][j] == scores[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            matches[i] = j
    return scores[-1][-1] + 1, matches


def slot_names(
    outline: Outline, pivot: Outline | None, path: str = "/"
) -> Iterator[str]:
    """Yield each node's slot name in preorder: the path to its match in the pivot, using labels where unmatched.

    A container's name ends in a slash and is a prefix of all its descendants' names.
    """
    yield path
    matches = simple_tree_matching(outline, pivot)[1] if pivot else {}
    for i, child in enumerate(outline[1]):
        suffix = "/" if child[0].partition(":")[0] in _CONTAINER_TAGS else "."
        pivot_child = pivot[1][matches[i]] if i in matches else None
        yield from slot_names(
            child, pivot_child, f"{path}{matches.get(i, child[0])}{suffix}"
        )

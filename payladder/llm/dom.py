"""Fault-tolerant parsing of HTML into trees of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

import numpy as np

from payladder.llm.arrays import run_offsets

NAME_BUCKETS = 4096


class NodeKind(IntEnum):
    TEXT = 0
    PARAGRAPH = 1
    HEADLINE = 2
    HEADING = 3
    GROUP = 4
    TABLE = 5
    BOX = 6
    ARTICLE = 7
    MAIN = 8
    HEADER = 9
    FURNITURE = 10


class ElementHint(IntEnum):
    """Whether an element's attributes suggest content or boilerplate (``FURNITURE``)."""

    FURNITURE = -2
    DOUBTFUL = -1
    NONE = 0
    CONTENT = 1


_TAGS_BY_KIND = {
    NodeKind.PARAGRAPH: "p li dt dd pre caption figcaption summary address",
    NodeKind.HEADLINE: "h1",
    NodeKind.HEADING: "h2 h3 h4 h5 h6",
    NodeKind.GROUP: "ul ol dl blockquote figure section details hgroup",
    NodeKind.TABLE: "table thead tbody tfoot tr td th",
    NodeKind.BOX: "div center",
    NodeKind.ARTICLE: "article",
    NodeKind.MAIN: "main",
    NodeKind.HEADER: "header",
    NodeKind.FURNITURE: "nav menu footer aside form fieldset dialog button select svg object video audio canvas",
}
_KIND_BY_TAG = {
    tag: kind for kind, tags in _TAGS_BY_KIND.items() for tag in tags.split()
}
_BREAK_TAGS = {"br", "hr", "body"}
# Open elements that a start tag implicitly closes when it appears directly inside them. Any block closes a paragraph.
_IMPLICIT_CLOSE_RULES = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
_TAGS_CLOSED_ON_OPEN = {
    tag: {"p", *_IMPLICIT_CLOSE_RULES.get(tag, "").split()} for tag in _KIND_BY_TAG
}

_VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr html head".split()
)


def _compile_word_pattern(words: str) -> re.Pattern:
    """Compile a regex matching any of ``words``, optionally pluralised or with a common affix, as in "mainmenu"."""
    prefixes = "main|site|page|top|sub|left|right"
    suffixes = "bar|box|list|links|buttons|posts|banner|notice|slot|wrap"
    return re.compile(
        rf"\b(?:{prefixes})?(?:{'|'.join(words.split())})s?(?:{suffixes})?\b"
    )


# Keywords matched against class, id and role attributes and custom tag names. The first set marks ads and notices,
# even on inline elements. The second marks other boilerplate. The third may be boilerplate or a section's topic.
_INLINE_BOILERPLATE_WORDS = _compile_word_pattern(
    "ad advert advertisement adsense adsbygoogle sponsored promo cookie gdpr popup newsletter"
)
_BOILERPLATE_WORDS = _compile_word_pattern(
    "nav navigation menu breadcrumb pagination pager masthead topbar toolbar banner foot footer contentinfo copyright "
    "sidebar aside complementary widget modal dialog subscribe signup login cta comment disqus"
)
_AMBIGUOUS_BOILERPLATE_WORDS = _compile_word_pattern(
    "related recommended recommendation trending share sharing social consent notice alert search tags side rail "
    "reply replies responses sponsor advertising promotion subscription"
)
_DISCUSSION_WORDS = _compile_word_pattern("discussion")
# Boilerplate keywords that are almost never a section's topic, followed by keywords that indicate content.
_STRONG_BOILERPLATE_WORDS = _compile_word_pattern(
    "ad advert promo banner nav sidebar footer widget newsletter comment disqus"
)
_CONTENT_WORDS = re.compile(
    r"\b(?:article|content|entry|main|post|story|body|text|prose)\b"
)
# Class names such as "has-sidebar" describe the layout around an element, not the element.
_LAYOUT_MODIFIER_PATTERN = re.compile(r"(?<![A-Za-z])(?:has|with|no)[-_]\S*")
_HEADER_WORDS = re.compile(r"\bhead(?:er)?\b")

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>])(.*?)(?:</\1[^>]*>?|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HINT_ATTRIBUTE_PATTERN = re.compile(
    r"(?:class|id|role|style)\s*=|hidden", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_PART_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Truncate long numeric character references: Python rejects integers with thousands of digits, and eight digits
# already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class DomForest:
    """The DOM nodes of multiple pages, stored as arrays in document order. Each page's root is its own parent.

    Elements have a ``hint`` and a ``name`` (a hash of the tag and attributes). Headings have a ``rank`` from 1 to 6.
    Text nodes have ``chars``, ``link_chars`` and ``links`` counts, with their text in ``texts``. An inline element
    becomes a node only if it is hidden or marked as boilerplate, and the enclosing text block resumes after it.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        nodes: list[tuple[int, ...]] = []
        self.texts: list[str] = []
        self.titles = [_PageParser(nodes, self.texts).read(html) for html in pages]
        columns = np.array(nodes, np.int64).reshape(-1, 9).T.copy()
        self.parent, depth, self.kind, self.hint, self.name, self.rank = columns[:6]
        self.chars, self.link_chars, self.links = columns[6:]
        self.roots = np.flatnonzero(depth == 0)
        self.page = (depth == 0).cumsum() - 1
        self.leaves = np.flatnonzero(self.kind == NodeKind.TEXT)
        depth_order = depth.argsort(kind="stable")
        self.levels = np.split(depth_order, run_offsets(depth[depth_order])[1:-1])[1:]

    def gathered(
        self, values: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum ``values`` over each subtree. ``weights`` scales each node's sum before it is added to its parent."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(
                sums,
                self.parent[level],
                sums[level] if weights is None else sums[level] * weights[level],
            )
        return sums

    def inherited(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Combine each node's value with the values of all its ancestors."""
        values = values.copy()
        for level in self.levels:
            values[level] = combine(values[level], values[self.parent[level]])
        return values

    def within(self, flags: np.ndarray) -> np.ndarray:
        """Return a mask of the flagged nodes and their descendants."""
        return self.inherited(flags, np.logical_or)

    def holding(self, flags: np.ndarray) -> np.ndarray:
        """Return a mask of the flagged nodes and their ancestors."""
        return self.gathered(flags) > 0

    def best(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the index of the highest-scoring node on its page. Ties go to the first node."""
        max_indices = np.flatnonzero(
            scores == np.maximum.reduceat(scores, self.roots)[self.page]
        )
        return max_indices[max_indices.searchsorted(self.roots)][self.page]


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements. Inline boilerplate saves the enclosing text block in ``interrupted``."""

    tag: str
    node: int
    depth: int
    block_tag: str
    interrupted: tuple[list[str], int, int] | None = None


class _PageParser:
    def __init__(self, nodes: list[tuple[int, ...]], texts: list[str]) -> None:
        self._nodes, self._texts = nodes, texts
        self._open = [_OpenElement("", len(nodes), 0, "")]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._links = self._link_depth = 0
        nodes.append((len(nodes), 0, NodeKind.BOX.value, 0, 0, 0, 0, 0, 0))

    def read(self, html: str) -> str:
        """Parse the page, append its nodes and texts, and return its title."""
        parts = _MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[3::6], parts[4::6], parts[5::6], parts[6::6], strict=True
        ):
            tag = tag and tag.lower()
            if tag in _KIND_BY_TAG or tag in _BREAK_TAGS:
                self._end_block()
                if closing:
                    self._close(tag)
                elif tag in _KIND_BY_TAG and not (
                    tag == "svg" and attributes.endswith("/")
                ):
                    self._start(tag, attributes)
            elif closing:
                self._close(tag)
            elif (
                tag
                and tag not in _VOID_TAGS
                and not attributes.endswith((" /", '"/', "'/"))
                and attributes != "/"
            ):
                self._start_inline(tag, attributes)
            if tag == "a":
                self._link_depth = (
                    0
                    if closing or "href" not in attributes.lower()
                    else len(self._open)
                )
                self._links += self._link_depth > 0
            if text:
                self._add_text(text)
        self._end_block()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        self._end_block()
        titles = (
            raw
            for tag, raw in zip(parts[1::6], parts[2::6], strict=True)
            if tag and tag.lower() == "title"
        )
        return " ".join(_decode_char_refs(next(titles, "")).split())

    def _add_text(self, text: str) -> None:
        self._pieces.append(_decode_char_refs(text))
        if self._link_depth:
            self._link_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            parent = self._open[-1]
            counts = (len(text), min(self._link_chars, len(text)), self._links)
            self._nodes.append(
                (parent.node, parent.depth + 1, NodeKind.TEXT.value, 0, 0, 0, *counts)
            )
            self._texts.append(text)
        self._pieces, self._link_chars, self._links = [], 0, 0

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1].block_tag in _TAGS_CLOSED_ON_OPEN[tag]:
            self._close(self._open[-1].block_tag)
        self._push(_OpenElement(tag, *self._add_element(tag, attributes), tag))

    def _start_inline(self, tag: str, attributes: str) -> None:
        parent = self._open[-1]
        if (attributes or "-" in tag) and _is_inline_boilerplate(tag, attributes):
            saved_block = self._pieces, self._link_chars, self._links
            self._push(
                _OpenElement(
                    tag,
                    *self._add_element(tag, attributes),
                    parent.block_tag,
                    saved_block,
                )
            )
            self._pieces, self._link_chars, self._links = [], 0, 0
        elif self._open_tags.get(tag):
            # Track the nested element so its end tag does not close the enclosing inline boilerplate element.
            self._push(parent._replace(tag=tag, interrupted=None))

    def _add_element(self, tag: str, attributes: str) -> tuple[int, int]:
        parent = self._open[-1]
        self._nodes.append(
            (
                parent.node,
                parent.depth + 1,
                *_classify_element(tag, attributes),
                0,
                0,
                0,
            )
        )
        return len(self._nodes) - 1, parent.depth + 1

    def _push(self, element: _OpenElement) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _close(self, tag: str) -> None:
        remaining = self._open_tags.get(tag, 0) - 1
        while 0 <= remaining < self._open_tags[tag]:
            element = self._open[-1]
            if element.interrupted or element.tag in _KIND_BY_TAG:
                self._end_block()
            if element.interrupted:
                self._pieces, self._link_chars, self._links = element.interrupted
            self._open_tags[self._open.pop().tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0


def _decode_char_refs(text: str) -> str:
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def _is_inline_boilerplate(tag: str, attributes: str) -> bool:
    if "-" not in tag and not _HINT_ATTRIBUTE_PATTERN.search(attributes):
        return False
    kind, hint, *_ = _classify_element(tag, attributes)
    return kind == NodeKind.FURNITURE or hint == ElementHint.FURNITURE


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[int, int, int, int]:
    """Return an element's kind, hint, name hash and heading rank."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    class_tokens = _tokenize_names(
        tag if "-" in tag else "", attrs.get("class", ""), attrs.get("role", "")
    )
    id_tokens = _tokenize_names(attrs.get("id", ""))
    kind = (
        NodeKind.MAIN
        if attrs.get("role") == "main"
        else _KIND_BY_TAG.get(tag, NodeKind.BOX)
    )
    # Ignore aria-hidden on inline elements: they are hidden from screen readers but usually still visible.
    is_aria_hidden = attrs.get("aria-hidden") == "true" and tag in _KIND_BY_TAG
    if (
        "hidden" in attrs
        or is_aria_hidden
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        kind = NodeKind.FURNITURE
    elif kind == NodeKind.BOX and _HEADER_WORDS.search(f"{class_tokens} {id_tokens}"):
        kind = NodeKind.HEADER
    name_hash = (
        crc32(f"{tag} {attrs.get('class', class_tokens + id_tokens)}".encode())
        % NAME_BUCKETS
    )
    rank = int(tag[1]) if kind in (NodeKind.HEADLINE, NodeKind.HEADING) else 0
    return kind.value, _infer_hint(tag, class_tokens, id_tokens).value, name_hash, rank


def _tokenize_names(*names: str) -> str:
    return " ".join(
        _NAME_PART_PATTERN.findall(_LAYOUT_MODIFIER_PATTERN.sub("", " ".join(names)))
    ).lower()


def _infer_hint(tag: str, class_tokens: str, id_tokens: str) -> ElementHint:
    """Infer an element's hint. An id is weaker evidence than a class, as it may just name a section's topic."""
    all_tokens = f"{class_tokens} {id_tokens}"
    if tag not in _KIND_BY_TAG and "-" not in tag:
        return (
            ElementHint.FURNITURE
            if _INLINE_BOILERPLATE_WORDS.search(class_tokens)
            or _INLINE_BOILERPLATE_WORDS.fullmatch(id_tokens)
            else ElementHint.NONE
        )
    if any(
        pattern.search(class_tokens)
        for pattern in (
            _INLINE_BOILERPLATE_WORDS,
            _BOILERPLATE_WORDS,
            _AMBIGUOUS_BOILERPLATE_WORDS,
        )
    ):
        return ElementHint.FURNITURE
    if _INLINE_BOILERPLATE_WORDS.search(id_tokens) or _BOILERPLATE_WORDS.search(
        id_tokens
    ):
        may_be_topic = _KIND_BY_TAG.get(tag) in (
            NodeKind.HEADLINE,
            NodeKind.HEADING,
        ) or (tag == "section" and not _STRONG_BOILERPLATE_WORDS.search(id_tokens))
        return ElementHint.DOUBTFUL if may_be_topic else ElementHint.FURNITURE
    if _AMBIGUOUS_BOILERPLATE_WORDS.search(id_tokens) or _DISCUSSION_WORDS.search(
        all_tokens
    ):
        return ElementHint.DOUBTFUL
    return (
        ElementHint.CONTENT if _CONTENT_WORDS.search(all_tokens) else ElementHint.NONE
    )

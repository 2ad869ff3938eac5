"""Text, markup and position features for classifying a text block as main content or boilerplate."""

from __future__ import annotations

import re

import numpy as np

from payladder.llm.dom import DomForest, ElementHint, NodeKind

# Keywords of notices and ads, and headings of comment sections and other boilerplate around an article.
_NOTICE_WORDS = re.compile(
    r"©|cookie|all rights reserved|privacy policy|terms of|subscribe|newsletter|sign up|log in|advertisement|sponsored"
)
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"^(?:\d+ |readers?'? |user )?(?:comments?|responses?|replies|kommentare|commentaires|comentarios)\W*\d*\W*$"
    r"|^(?:related|recommended|most read|most popular|more|share this)"
    r"(?: (?:articles?|posts?|story|stories|news|links|content|for you))?\W*$"
    r"|^leave a (?:comment|reply)\W*$|^you (?:may|might) (?:also )?(?:like|enjoy)\W*$"
)
# Text counts as a notice if it has at least one notice keyword per this many characters.
_CHARS_PER_NOTICE_WORD = 100
_MIN_TITLE_CHARS = 15
_MIN_PROSE_CHARS = 80


def text_features(forest: DomForest) -> dict[str, np.ndarray]:
    """Return per-node feature arrays keyed by feature name. Values are only meaningful for text nodes."""
    kind = forest.kind
    nodes = np.arange(len(forest.kind))
    heading_ranks = _heading_ranks(forest)
    is_boilerplate = _furniture(forest, heading_ranks)
    prose_chars = (forest.chars - forest.link_chars) * ~forest.within(is_boilerplate)
    in_boilerplate_section = _under_boilerplate_heading(forest)
    notice_density = _notice_density(forest)
    prose_chars = prose_chars * ~in_boilerplate_section * (1 - 0.75 * notice_density)

    is_headline = _find_headlines(forest, heading_ranks, prose_chars)
    in_content_root = forest.within(
        _find_content_roots(forest, prose_chars, is_headline)
    )
    lead_node = forest.best(
        np.minimum(prose_chars, _MIN_PROSE_CHARS)
        * (in_content_root & (heading_ranks == 0))
    )
    nesting_differs, in_small_box = _compare_to_lead_paragraph(
        forest, prose_chars, lead_node
    )
    outside_main_flow = (nesting_differs | ~in_content_root) & ~is_headline
    in_ambiguous_element = forest.within(forest.hint == ElementHint.DOUBTFUL)
    link_density = forest.link_chars / np.maximum(forest.chars, 1)
    in_article = forest.within(
        (kind == NodeKind.ARTICLE) & forest.holding(nodes == lead_node)
    )
    in_content_markup = forest.within(
        (kind == NodeKind.MAIN) | (forest.hint == ElementHint.CONTENT)
    )
    in_separate_box = nesting_differs & in_small_box & ~is_headline
    is_likely_content = in_article | (in_content_root & in_content_markup)
    return {
        "bias": np.ones(len(kind)),
        "in_core": in_content_root,
        "in_article": in_article,
        "in_announced_content": in_content_markup,
        "in_furniture": forest.within(is_boilerplate),
        "in_doubtful_section": in_ambiguous_element & ~outside_main_flow,
        "in_doubtful_box": in_ambiguous_element & outside_main_flow,
        "headline": is_headline,
        "before_headline": nodes < forest.best(is_headline),
        "log_length": np.log(np.clip(forest.chars / _MIN_PROSE_CHARS, 1 / 8, 8)),
        "link_share": link_density,
        "among_links": _in_link_list(forest, link_density),
        "boxed_apart": in_separate_box & ~is_likely_content,
        "boxed_in_content": in_separate_box & is_likely_content,
        "under_furniture_heading": in_boilerplate_section,
        "notice_words": notice_density,
        "notice_words_apart": notice_density * outside_main_flow,
        "like_lead": (
            forest.name[forest.parent] == forest.name[forest.parent[lead_node]]
        )
        & ~outside_main_flow,
    }


def _heading_ranks(forest: DomForest) -> np.ndarray:
    """Score heading text: 1 for any heading, plus 1 for an h1, plus 2 if the text appears in the page title."""
    parent_kind = np.where(
        forest.kind == NodeKind.TEXT, forest.kind[forest.parent], NodeKind.TEXT
    )
    ranks = (parent_kind == NodeKind.HEADING) + 2 * (parent_kind == NodeKind.HEADLINE)
    for index in np.flatnonzero(
        ((ranks > 0) & (forest.chars >= _MIN_TITLE_CHARS))[forest.leaves]
    ):
        node = forest.leaves[index]
        ranks[node] += 2 * (forest.texts[index] in forest.titles[forest.page[node]])
    return ranks


def _notice_density(forest: DomForest) -> np.ndarray:
    """Return the density of notice keywords in each text, normalised by length to the range 0 to 1."""
    match_counts = np.zeros(len(forest.kind))
    match_counts[forest.leaves] = [
        len(_NOTICE_WORDS.findall(text.lower())) for text in forest.texts
    ]
    return np.minimum(
        match_counts * _CHARS_PER_NOTICE_WORD / np.maximum(forest.chars, 1), 1
    )


def _in_link_list(forest: DomForest, link_density: np.ndarray) -> np.ndarray:
    """Flag text that is mostly link text and belongs to a row or list of links."""
    is_link_heavy = forest.gathered(forest.link_chars) > 0.7 * forest.gathered(
        forest.chars
    )
    return forest.within(is_link_heavy & (forest.gathered(forest.links) > 1)) & (
        link_density > 0.5
    )


def _furniture(forest: DomForest, heading_ranks: np.ndarray) -> np.ndarray:
    """Flag elements marked up as boilerplate, unless they clearly wrap the article."""
    kind = forest.kind
    has_major_heading = forest.holding(heading_ranks >= 2)
    has_boilerplate_hint = forest.hint == ElementHint.FURNITURE
    non_link_chars = forest.chars - forest.link_chars
    subtree_chars = forest.gathered(non_link_chars)
    page_fraction = subtree_chars / np.maximum(
        subtree_chars[forest.roots][forest.page], 1
    )
    in_content_markup = forest.within(
        np.isin(kind, (NodeKind.ARTICLE, NodeKind.MAIN))
    ) | (forest.hint == ElementHint.CONTENT)
    marked_boilerplate = (
        (kind == NodeKind.FURNITURE)
        | has_boilerplate_hint
        | ((kind == NodeKind.HEADER) & ~(in_content_markup & has_major_heading))
    )
    contains_article = forest.holding(
        (kind == NodeKind.MAIN)
        | ((kind == NodeKind.ARTICLE) & has_major_heading & ~marked_boilerplate)
    )

    # A minor heading is enough if the element contains content markup or the page has no other prose.
    is_title = (heading_ranks > 0) & ~_find_boilerplate_headings(forest)
    has_content_markup = forest.holding(
        ((forest.hint == ElementHint.CONTENT) | (kind == NodeKind.ARTICLE))
        & forest.holding(is_title)
    )
    outside_boilerplate = ~forest.within(marked_boilerplate)
    has_other_title, has_other_prose = (
        np.bincount(forest.page, outside_boilerplate & mask) > 0
        for mask in (is_title, non_link_chars >= _MIN_PROSE_CHARS)
    )
    is_only_candidate = ~has_other_title[forest.page] & (
        has_content_markup | ~has_other_prose[forest.page]
    )
    wraps_article = (
        (has_major_heading | (forest.holding(is_title) & is_only_candidate))
        & (page_fraction > 0.5)
        & (kind != NodeKind.HEADER)
    )
    return marked_boilerplate & ~contains_article & ~wraps_article


def _find_boilerplate_headings(forest: DomForest) -> np.ndarray:
    """Flag the text nodes of boilerplate headings such as "Comments"."""
    is_match = np.zeros(len(forest.kind), bool)
    for index in np.flatnonzero(
        forest.kind[forest.parent[forest.leaves]] == NodeKind.HEADING
    ):
        is_match[forest.leaves[index]] = bool(
            _BOILERPLATE_HEADING_PATTERN.search(forest.texts[index].lower())
        )
    return is_match


def _under_boilerplate_heading(forest: DomForest) -> np.ndarray:
    """Flag each boilerplate heading and its following siblings, up to the next heading of the same or higher level."""
    nodes = np.arange(len(forest.kind))
    is_section_start = np.zeros(len(forest.kind), bool)
    is_section_start[forest.parent[_find_boilerplate_headings(forest)]] = True
    sibling_order = forest.parent.argsort(kind="stable")
    in_section = np.zeros(len(nodes), bool)
    levels = forest.rank[sibling_order]
    parents = forest.parent[sibling_order]
    for level in np.unique(forest.rank[is_section_start]):
        last_heading = np.maximum.accumulate(nodes * ((levels > 0) & (levels <= level)))
        in_section[sibling_order] |= is_section_start[sibling_order[last_heading]] & (
            parents[last_heading] == parents
        )
    return forest.within(in_section)


def _find_headlines(
    forest: DomForest, heading_ranks: np.ndarray, prose_chars: np.ndarray
) -> np.ndarray:
    """Flag the most likely article headline on each page: a prominent heading closely followed by prose."""
    precedes_prose = np.zeros(len(prose_chars), bool)
    for distance in (1, 2, 3):
        current = forest.leaves[:-distance]
        following = forest.leaves[distance:]
        precedes_prose[current] |= (prose_chars[following] >= _MIN_PROSE_CHARS) & (
            forest.page[current] == forest.page[following]
        )
    bonus = (
        2 * precedes_prose
        + (prose_chars >= _MIN_TITLE_CHARS)
        + forest.within(forest.kind == NodeKind.ARTICLE)
    )
    scores = (heading_ranks + bonus - (forest.rank[forest.parent] > 2)) * (
        (heading_ranks > 0) & (prose_chars > 0)
    )
    return (np.arange(len(prose_chars)) == forest.best(scores)) & (scores >= 4)


def _find_content_roots(
    forest: DomForest, prose_chars: np.ndarray, is_headline: np.ndarray
) -> np.ndarray:
    """Flag the element on each page with the most prose in its near descendants, and any enclosing article.

    The smallest container that holds both the headline and the first prose after it is strongly preferred.
    """
    kind = forest.kind
    nodes = np.arange(len(prose_chars))
    has_multiple_texts = forest.gathered(kind == NodeKind.TEXT) > 1
    is_container = np.isin(kind, (NodeKind.ARTICLE, NodeKind.MAIN)) | (
        np.isin(kind, (NodeKind.BOX, NodeKind.TABLE)) & has_multiple_texts
    )
    is_container[forest.roots] = True
    first_prose_node = forest.best(
        np.minimum(prose_chars, _MIN_PROSE_CHARS) * (nodes > forest.best(is_headline))
    )
    is_common_ancestor = (
        is_container
        & forest.holding(is_headline)
        & forest.holding(nodes == first_prose_node)
    )
    is_lowest_ancestor = is_common_ancestor & (
        nodes == forest.best(nodes * is_common_ancestor)
    )
    is_prose_article = (kind == NodeKind.ARTICLE) & forest.holding(prose_chars > 0)
    is_main_article = is_prose_article & (
        forest.holding(is_headline)
        | (np.bincount(forest.page, is_prose_article)[forest.page] == 1)
    )

    scores = (
        forest.gathered(prose_chars, np.where(is_container, 0.25, 1.0)) * is_container
    )
    scores *= (
        np.where(is_main_article, 30, 1)
        * np.where(is_lowest_ancestor, 12, 1)
        * np.where(forest.hint > 0, 1.5, 1)
    )
    is_best = nodes == forest.best(scores)
    return is_best | (forest.holding(is_best) & (kind == NodeKind.ARTICLE))


def _compare_to_lead_paragraph(
    forest: DomForest, prose_chars: np.ndarray, lead_node: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: text in a box nested differently from the article's first paragraph, and text in a small box."""
    is_box = np.isin(forest.kind, (NodeKind.BOX, NodeKind.ARTICLE))
    nesting_signature = forest.inherited(is_box * (forest.name + 1), np.add)
    nearest_box = forest.inherited(is_box * np.arange(len(is_box)), np.maximum)
    paragraph_counts = np.bincount(
        nearest_box, prose_chars >= _MIN_PROSE_CHARS, len(is_box)
    )
    contains_lead = forest.holding(np.arange(len(is_box)) == lead_node)
    return (nesting_signature != nesting_signature[lead_node]) & ~contains_lead[
        nearest_box
    ], paragraph_counts[nearest_box] < 3

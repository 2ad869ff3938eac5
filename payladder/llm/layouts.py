"""Synthetic labelled training pages: filler-text articles in randomly generated layouts.

Labelled pages from a crawl tend to come from a few sites, so a model trained on them alone would overfit to their
markup. These pages add variety: semantic tags, descriptive or missing class names, boilerplate inside the article,
and articles whose sections and sentences contain boilerplate keywords.
"""

from __future__ import annotations

from random import Random
from string import ascii_lowercase

# Maps each kind of boilerplate to its semantic tag (if any) and its common class or id names.
_BOILERPLATE_ELEMENTS = {
    "header": ("header", "header site-header masthead top-banner"),
    "menu": ("nav", "menu main-nav navbar breadcrumbs"),
    "notice": ("dialog", "cookie-banner consent notice newsletter"),
    "advert": ("aside", "ad ad-slot sponsored promo"),
    "sidebar": ("aside", "sidebar widget right-rail"),
    "teasers": ("aside", "related share-links trending"),
    "comments": (None, "comments comment-list responses discussion"),
    "footer": ("footer", "footer site-footer copyright"),
}
_NOTICES = (
    "We use cookies.",
    "Read our privacy policy.",
    "Subscribe to our newsletter.",
    "Sign up or log in.",
)
_TOPICS = (
    "introduction",
    "methods",
    "discussion",
    "related-work",
    "social-life",
    "side-effects",
    "navigation",
)
_ARTICLE_WRAPPERS = {
    "semantic": (
        "<article>{}</article>",
        "<main><article>{}</article></main>",
        "<main>{}</main>",
    ),
    "named": (
        "<div class=content>{}</div>",
        "<div id=main><div class=post>{}</div></div>",
    ),
    "plain": (
        "<div>{}</div>",
        "<div class=c7><div>{}</div></div>",
        "<table><tr><td>{}</table>",
        "{}",
    ),
}
_INLINE_BOILERPLATE_TAGS = (
    "span hidden",
    "span class=ad",
    "ins class=sponsored",
    "promo-card",
)
_UNMARKED_TEMPLATES = ("<div class=c{1}>{0}</div>",) * 2 + (
    "<div>{0}</div>",
    "<p>{0}</p>",
    "<table><tr><td>{0}</table>",
)
_PAGE_TEMPLATES = (
    *["{}{}{}"] * 3,
    "<div class=page>{}{}{}</div>",
    "{}<div id=content>{}{}</div>",
    "<form>{}{}{}</form>",
    "<div class='layout sidebar-left'>{}{}{}</div>",
    "<table><tr><td>{}<td>{}<td>{}</table>",
    "<table><tr><td>{}<tr><td>{}<tr><td>{}</table>",
)


class SyntheticPage:
    """A generated page's ``html`` and its ground-truth ``article`` blocks. Deterministic for a given ``seed``."""

    def __init__(self, seed: int) -> None:
        self._dice = Random(seed)
        self._style = self._dice.choice(list(_ARTICLE_WRAPPERS))
        self._line = self._dice.choice(["<p>{}</p>"] * 6 + ["<div>{}</div>", "{}<br>"])
        self.article: list[str] = []
        self.html = self._page()

    def _page(self) -> str:
        if self._chance(0.06):
            return self._paragraphs(2)
        if self._style != "plain" and self._chance(0.06):
            return self._boxes("menu", "notice", "footer")
        title = self._content(3, 10) if self._chance(0.9) else ""
        tag = self._dice.choice(["h1", "h1", "h1", "h2"])
        headline = title and f"<{tag}>{title}</{tag}>"
        if self._style == "semantic" and tag == "h1" and self._chance(0.3):
            headline = f"<header>{headline}</header>"
        body = self._paragraphs(3) + "".join(
            self._part() for _ in range(self._dice.randrange(7))
        )
        trailer_kind = self._dice.choice(["comments", "comments", "teasers"])
        trailer = self._dice.choice(
            [
                self._box(trailer_kind, telling=True),
                self._furniture(trailer_kind, worded=True),
                *[""] * 4,
            ]
        )
        wrapper = self._dice.choice(_ARTICLE_WRAPPERS[self._style])
        article = wrapper.format(headline + body + trailer)
        is_unwrapped = wrapper == "{}"
        before = self._boxes("notice", "header", "menu", "advert", telling=is_unwrapped)
        after = self._boxes(
            "sidebar", "teasers", "comments", "advert", "footer", telling=is_unwrapped
        )
        page = self._dice.choice(
            _PAGE_TEMPLATES if title else _PAGE_TEMPLATES[:1]
        ).format(before, article, after)
        return f"<title>{title if self._chance(0.6) else self._words(1, 3)}</title><body>{page}</body>"

    def _part(self) -> str:
        """Generate a random fragment of the article body, which may be content or boilerplate."""
        match self._dice.randrange(15):
            case 0:
                return f"<h2>{self._content(1, 6)}</h2>{self._paragraphs(3)}"
            case 1 | 2:
                heading = f"<h2>{self._content(1, 3)}</h2>" if self._chance(0.7) else ""
                return f"<section id={self._dice.choice(_TOPICS)}>{heading}{self._paragraphs(2)}</section>"
            case 3:
                return f"<ul>{''.join(f'<li>{self._content(1, 8)}' for _ in range(3))}</ul>"
            case 4:
                return f"<table>{''.join(f'<tr><td>{self._content(1, 2)}' for _ in range(3))}</table>"
            case 5:
                tag = self._dice.choice(["blockquote", "pre", "figure"])
                return f"<{tag}>{self._content(3, 40)}</{tag}>"
            case 6:
                return f"<p><a href=/>{self._content(2, 7)}</a></p>"
            case 7:
                return self._line.format(
                    self._content(12, 70, self._dice.choice(_NOTICES))
                )
            case 8 | 9:
                return self._box(
                    self._dice.choice(["advert", "teasers", "notice", "menu"]),
                    telling=True,
                )
            case 10 if self._style != "semantic":
                return self._links(3)
            case 11:
                tag, _, attributes = self._dice.choice(
                    _INLINE_BOILERPLATE_TAGS
                ).partition(" ")
                return self._line.format(
                    f"{self._content(9, 70)}<{tag} {attributes}>{self._words(1, 25)}</{tag}>"
                )
            case 12 if self._style != "plain":
                return _UNMARKED_TEMPLATES[0].format(
                    self._content(5, 80), self._dice.randrange(10**6)
                )
        return self._paragraphs(3)

    def _boxes(self, *kinds: str, telling: bool = False) -> str:
        return "".join(
            self._box(kind, telling=telling) for kind in kinds if self._chance(0.6)
        )

    def _box(self, kind: str, *, telling: bool = False) -> str:
        """Generate a boilerplate element. With ``telling``, keywords identify it whenever its markup does not."""
        tag, names = _BOILERPLATE_ELEMENTS[kind]
        has_markup_hint = self._style != "plain" and self._chance(0.75)
        content = self._furniture(
            kind, worded=(telling and not has_markup_hint) or self._chance(0.5)
        )
        if not has_markup_hint:
            templates = (
                _UNMARKED_TEMPLATES[:1]
                if telling or "<h" in content
                else _UNMARKED_TEMPLATES
            )
            return self._dice.choice(templates).format(
                content, self._dice.randrange(10**6)
            )
        if self._style == "semantic" and tag and self._chance(0.7):
            return f"<{tag}>{content}</{tag}>"
        tag = self._dice.choice(["div", "section" if "<" in content else "p"])
        return f"<{tag} {self._dice.choice(['class', 'id'])}={self._dice.choice(names.split())}>{content}</{tag}>"

    def _furniture(self, kind: str, worded: bool) -> str:
        match kind:
            case "header":
                return self._dice.choice(
                    ["<h1>{}</h1>", "<a href=/>{}</a>", "<p>{}</p>"]
                ).format(self._words(1, 3))
            case "notice":
                sentences = self._dice.sample(_NOTICES, self._dice.randint(1, 4))
                return " ".join(
                    f"{sentence * worded} {self._words(4, 16)}"
                    for sentence in sentences
                )
            case "advert":
                return f"{self._dice.choice(['Advertisement', 'Sponsored']) * worded} {self._words(3, 18)}"
            case "sidebar":
                return f"<h3>{self._words(1, 3)}</h3><p>{self._words(8, 50)}</p>{self._links(4)}"
            case "teasers":
                return f"<h3>{'Related articles' if worded else self._words(1, 3)}</h3>{self._links(9)}"
            case "comments":
                template = self._dice.choice(
                    [
                        "<div><b>{}</b><p>{}</p></div>",
                        "<article>{}<p>{}</article>",
                        "<p>{}: {}",
                    ]
                )
                comments = (
                    template.format(self._words(1, 2), self._words(5, 90))
                    for _ in range(self._dice.randint(1, 5))
                )
                return "<h2>Comments</h2>" * worded + "".join(comments)
            case "footer":
                return f"<p>{'© All rights reserved.' * worded} {self._words(3, 25)}</p>{self._links(2) * worded}"
        return self._links(2)

    def _links(self, max_words: int) -> str:
        links = [
            f"<a href=/>{self._words(1, max_words)}</a>"
            for _ in range(self._dice.randint(3, 7))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else f"<p>{' | '.join(links)}</p>"
        )

    def _paragraphs(self, max_paragraphs: int) -> str:
        length_ranges = self._dice.choices(
            [(1, 8), (9, 40), (41, 130)],
            [1, 3, 3],
            k=self._dice.randint(1, max_paragraphs),
        )
        return "".join(
            self._line.format(self._content(*length_range))
            for length_range in length_ranges
        )

    def _content(self, min_words: int, max_words: int, suffix: str = "") -> str:
        self.article.append(
            f"{self._words(min_words, max_words).capitalize()} {suffix}".strip()
        )
        return self.article[-1]

    def _words(self, min_words: int, max_words: int) -> str:
        word_lengths = self._dice.choices(
            range(2, 9), k=self._dice.randint(min_words, max_words)
        )
        return " ".join(
            self._dice.choice(ascii_lowercase) * length for length in word_lengths
        )

    def _chance(self, probability: float) -> bool:
        return self._dice.random() < probability

from html.parser import HTMLParser
from itertools import product

import numpy as np
import pytest

from payladder.llm import queries
from payladder.llm.content_model import ContentModel, TrainingSample, sum_product
from payladder.llm.dom import DomForest
from payladder.llm.layouts import SyntheticPage
from payladder.llm.main_text import extract_main_text, train_content_model
from tests.llm.texts import to_sorted_rows, documents, generate_prose, read_table_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic layouts, ranging from descriptive markup to no semantic hints at all.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>{body}"
    "<aside>{blurb}</aside><footer>{blurb}</footer></article><section id=comments><article><p>{comment}</p></article>"
    "</section></main><form><label>{blurb}</label><button>Send</button></form><footer>{blurb}</footer>",
    "named": "<div class='page has-sidebar'><div class=cookieBar>{blurb}</div><div id=top-menu>{menu}</div>"
    "<div class=post><h1>{title}</h1><div class=entry-content>{body}<div class=ad-slot>{blurb}</div></div></div>"
    "<div class=sidebar><p>{comment}</p></div><ol class=comment-list><li>{comment}<li>{comment}</ol></div>",
    "unnamed": "<div class=x1>{menu}</div><div class=x2>We use cookies. {blurb}</div><div class=x3><div class=x4>"
    "<h1>{title}</h1>{body}{menu}</div><div class=x5><h3>More</h3><p>{blurb}</p>{menu}</div></div><div class=x6>"
    "<div><b>reader</b><p>{comment}</p></div><div><b>reader</b><p>{comment}</p></div></div><div>© {blurb}</div>",
    "table": "<table><tr><td colspan=2>{blurb}<tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td>{blurb}</table>",
    "wrapped": "<form><nav>{menu}</nav><article><h1>{title}</h1><section>{body}</section></article><p>{blurb}</form>",
}


@pytest.fixture(scope="module")
def practised(spark):
    """Return a model trained only on the built-in synthetic pages."""
    return train_content_model(spark.createDataFrame([], "html string, text string"))


def page(layout, seed):
    lines = [
        generate_prose(seed, 6),
        *(
            generate_prose(100 * seed + n, (70, 2, 35)[n % 3])
            for n in range(1 + seed % 6)
        ),
    ]
    parts = {
        "menu": f"<ul>{''.join(f'<li><a href=/{n}>{generate_prose(n, 2)}</a>' for n in range(7))}</ul>",
        "title": lines[0],
        "body": "".join(f"<p>{line}" for line in lines[1:]) + "</p>",
        "blurb": generate_prose(seed + 5000, 12),
        "comment": generate_prose(seed + 6000, 60),
    }
    return (
        f"<html><head><title>Site</title></head><body>{layout.format(**parts)}</body></html>",
        "\n".join(lines),
    )


def extract_texts(spark, pages, model):
    extracted_df = extract_main_text(
        documents(
            spark, [(n, None, html) for n, html in enumerate(pages)], PAGES_SCHEMA
        ),
        model,
    )
    return [row.text for row in sorted(extracted_df.collect())]


def test_sum_product_matches_brute_force_marginals():
    forest = DomForest(["a<div>b<ul><li>c<li>d</ul></div>", "e"])
    rng = np.random.default_rng(5)
    num_nodes = len(forest.parent)
    unary_scores = rng.normal(0, 2, len(forest.leaves))
    pairwise_scores = rng.normal(1, 1, num_nodes)

    content_probs, agreement_probs = sum_product(forest, unary_scores, pairwise_scores)

    states = np.array(list(product((0, 1), repeat=num_nodes)))
    matches_parent = states == states[:, forest.parent]
    weights = np.exp(
        states[:, forest.leaves] @ unary_scores + matches_parent @ pairwise_scores
    )
    assert content_probs == pytest.approx(weights @ states / weights.sum())
    assert np.delete(agreement_probs, forest.roots) == pytest.approx(
        np.delete(weights @ matches_parent / weights.sum(), forest.roots)
    )


def test_gradient_matches_finite_difference_of_brute_force_log_likelihood():
    sample = TrainingSample.of(DomForest(["<nav>a</nav><article><p>b<p>c"]), [-1, 1, 0])
    forest = sample.forest
    rng = np.random.default_rng(6)
    states = np.array(list(product((0, 1), repeat=len(forest.parent))))
    params, direction = (
        [rng.normal(0, 0.5, len(param)) for param in ContentModel.neutral()]
        for _ in range(2)
    )

    def log_likelihood(step):
        feature_weights, pairwise_weights, name_weights = (
            param + step * delta for param, delta in zip(params, direction, strict=True)
        )
        unary_scores = (
            sample.features @ feature_weights
            + name_weights[forest.name[forest.parent[forest.leaves]]]
        )
        leaf_states = states[:, forest.leaves]
        matches_parent = states == states[:, forest.parent]
        weights = np.exp(
            leaf_states @ unary_scores + matches_parent @ pairwise_weights[forest.kind]
        )
        return np.log(
            weights[(leaf_states[:, :2] == (0, 1)).all(axis=1)].sum() / weights.sum()
        )

    directional_derivative = sum(
        map(np.dot, ContentModel(*params).gradient(sample), direction)
    )
    assert directional_derivative == pytest.approx(
        (log_likelihood(1e-5) - log_likelihood(-1e-5)) / 2e-5
    )


def test_training_improves_extraction_on_unseen_pages(spark, practised):
    unseen_pages = [SyntheticPage(seed) for seed in range(10_000, 10_300)]

    def exact_match_rate(model):
        texts = extract_texts(spark, [example.html for example in unseen_pages], model)
        return np.mean(
            [
                text == "\n".join(example.article)
                for text, example in zip(texts, unseen_pages, strict=True)
            ]
        )

    assert (
        exact_match_rate(ContentModel.neutral()) < 0.1
        and exact_match_rate(practised) > 0.88
    )


def test_keeps_sections_with_boilerplate_like_names_and_removes_embedded_boilerplate(
    spark, practised
):
    intro, body, outro, boilerplate = (generate_prose(seed, 30) for seed in range(4))
    full_text = f"Title\n{intro}\n{body}\n{outro}"
    template = f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{intro}</p>{{}}<p>{outro}</p></article>"
    section_ids = ("discussion", "social-history", "shareholders", "cookie-recipes")
    boilerplate_tags = [
        ("span", "class=ad"),
        ("ins", "class=adsbygoogle"),
        ("cookie-banner", ""),
        ("span", "hidden"),
    ]
    notice = "We use cookies, and our privacy policy says which cookies those are and what they are for. "
    cases = {
        template.format(
            f"<h2>Related work</h2><p>{body}"
        ): f"Title\n{intro}\nRelated work\n{body}\n{outro}",
        template.format(
            f"<h2>Recommended dose</h2><p>{body}"
        ): f"Title\n{intro}\nRecommended dose\n{body}\n{outro}",
        template.format(
            f"<h3>Related posts</h3><h4>A</h4><p>{boilerplate}<h2>End</h2>"
        ): f"Title\n{intro}\nEnd\n{outro}",
        **{
            template.format(f"<section id={section_id}><p>{body}</section>"): full_text
            for section_id in section_ids
        },
        **{
            template.format(f"<{tag} {attrs}>{boilerplate}</{tag}><p>{body}"): full_text
            for tag, attrs in boilerplate_tags
        },
        **{
            template.format(
                f"<p>{body[:9]}<{tag} {attrs}>{boilerplate}</{tag}>{body[9:]}"
            ): full_text
            for tag, attrs in boilerplate_tags
        },
        template.format(
            f"<p><span class=ad><span>Buy</span> now</span>{body}<span hidden>left open"
        ): full_text,
        template.format(
            f"<p><img class=ad src=x><span class=comment>{body}</span>"
        ): full_text,
        template.format(
            f"<div>{notice}</div><p>{body}</p><div>{notice * 20}</div>"
        ): full_text,
        f"<div class='site sidebar-right'><div class=post><h2>Title</h2><p>{intro}<p>{body}<p>{outro}</div>"
        f"<div class=sidebar><p>{boilerplate}</div></div>": full_text,
    }
    single_site_pages = [
        page("<nav>{menu}</nav><article><h1>{title}</h1>{body}</article>", seed)
        for seed in range(1, 9)
    ]

    for model in (
        practised,
        train_content_model(
            spark.createDataFrame(single_site_pages, "html string, text string")
        ),
    ):
        assert (
            dict(zip(cases, extract_texts(spark, cases, model), strict=True)) == cases
        )


@pytest.mark.parametrize("held_out", LAYOUTS)
def test_generalises_to_held_out_layout(spark, held_out):
    train_rows = [
        page(layout, seed)
        for name, layout in LAYOUTS.items()
        if name != held_out
        for seed in range(1, 9)
    ]
    model = train_content_model(
        spark.createDataFrame(train_rows, "html string, text string")
    )
    pages, expected_texts = zip(
        *(page(LAYOUTS[held_out], seed) for seed in range(20, 32)), strict=True
    )

    assert extract_texts(spark, pages, model) == list(expected_texts)


def test_training_learns_boilerplate_without_markup_hints(spark, practised):
    layout = "<article><h1>{title}</h1>{body}<div class=qq>{comment}</div></article>"
    train_rows = [
        *(page(layout, seed) for seed in range(1, 20)),
        (None, "a"),
        ("<p>b", None),
        ("<p>other", "unrelated"),
    ]
    pages, expected_texts = zip(
        *(page(layout, seed) for seed in range(20, 30)), strict=True
    )

    model = train_content_model(
        spark.createDataFrame(train_rows, "html string, text string")
    )

    assert extract_texts(spark, pages, practised) != list(expected_texts)
    assert extract_texts(spark, pages, model) == list(expected_texts)


def test_parses_malformed_and_large_html_without_truncation(spark, practised):
    paragraphs = [generate_prose(seed, 50) for seed in range(4000)]
    # Several of these pages are deliberately malformed.
    cases = {
        "<ARTICLE><P>a &amp;lt; b&#233;&#x41; &nosuch; 1 < 2": "a &lt; béA &nosuch; 1 < 2",
        "<article><p>\n c<b>d</b>\t<i>e</i><br>f": "cd e\nf",
        "<article><p title='a>b'>one<!-- <p>no --><script>x='</p>'</script> two<style>p{}</style><!-- open": "one two",
        f"<article><p>{paragraphs[0]}<p><a href=/>a link</a><ul><li>1<li>2</ul></div></span>": f"{paragraphs[0]}\na link\n1\n2",
        f'<article><p>{paragraphs[0]}<table><tr><td>1<td>2</table><pre>a\n  b</pre><p class="': f"{paragraphs[0]}\n1\n2\na b",
        f"<article><p>&#{'9' * 5000};&#{'0' * 5000}65;": "\ufffdA",
        "<div>" * 3000
        + f"<p>{paragraphs[0]}<p>{paragraphs[1]}": f"{paragraphs[0]}\n{paragraphs[1]}",
        "<article><p>" + "<p>".join(paragraphs): "\n".join(paragraphs),
        "plain text": "plain text",
        "<nav><a href=/>home</a></nav>": "",
        "": "",
        None: "",
    }

    assert extract_texts(spark, cases, practised) == list(cases.values())


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark, practised):
    model = practised
    rows = [(1, "u", "<p>a"), (1, "u", "<p>a"), (None, None, "<p>b")]

    assert to_sorted_rows(
        extract_main_text(documents(spark, rows, PAGES_SCHEMA), model)
    ) == to_sorted_rows((*row[:2], row[2][3:]) for row in rows)
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA), model).collect() == []


class ArticleParser(HTMLParser):
    """Reference parser that extracts the text lines inside <article> using the standard library."""

    def __init__(self, html):
        super().__init__()
        self.lines = [""]
        self.feed(html.partition("<article>")[2].partition("</article>")[0])
        self.close()

    def handle_starttag(self, tag, _):
        self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.lines += [""] * (tag not in ("a", "b", "i", "em", "span", "strong"))

    def handle_data(self, data):
        self.lines[-1] += data


def test_query_extracts_articles_from_generated_pages(spark, dirty_tables):
    expected = []
    for page_id, url, html in read_table_rows(
        dirty_tables, "pages", "page_id", "url", "html"
    ):
        text = "\n".join(
            " ".join(line.split())
            for line in ArticleParser(html or "").lines
            if line.split()
        )
        expected.append((page_id, url, text, len(text)))

    assert to_sorted_rows(
        queries.html_extraction(spark, dirty_tables)
    ) == to_sorted_rows(expected)

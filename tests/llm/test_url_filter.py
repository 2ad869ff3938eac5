import random
import re
from collections import Counter, defaultdict

import pytest

from payladder.llm import queries
from payladder.llm.url_filter import UrlFilter
from tests.comparing import assert_matches_sql
from tests.llm.texts import to_sorted_rows, documents

PAGES = "page_id bigint, url string"
LABELS = "page_id bigint, good boolean"


def test_parses_urls_and_applies_rules(spark):
    long_path = "/a" * 20_000
    # All URLs are synthetic.
    cases = [
        (
            "http://WWW.Example.NET/en/1?x=/de/#y",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?next=/a", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("ftp://net/", "net", "/", "net/", "block"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        (
            "http://a.b.example.com/de/#",
            "a.b.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        (
            "x://É.ORG/fr/http://example.net/",
            "É.org",
            "/fr/http://example.net/",
            "org/fr/",
            "allow",
        ),
        (f"http://deep.example{long_path}", "deep.example", long_path, None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages = documents(
        spark, [(page_id, case[0]) for page_id, case in cases_with_ids], PAGES
    )
    labels = spark.createDataFrame([(None, False), (1, None)], LABELS)

    result = UrlFilter(queries.URL_RULES).judge(pages, labels)

    assert to_sorted_rows(result.drop("template", "purity")) == to_sorted_rows(
        (page_id, *case[1:]) for page_id, case in cases_with_ids
    )


def test_templates_propagate_labels_to_unlabelled_pages(spark):
    url_patterns = {
        "http://mixed.example/news/{n}.html": (True, "/{any}/*.html"),
        "http://mixed.example/sport/{n}.html": (True, "/{any}/*.html"),
        "http://mixed.example/arts/{n}.html": (True, "/{any}/*.html"),
        "http://mixed.example/food/{n}.html": (True, "/{any}/*.html"),
        "http://mixed.example/tag/{word}/feed": (False, "/tag/*/feed"),
        "http://fine.example/tag/{word}/feed": (True, "/tag/*/feed"),
        "http://poor.example/9f86d081884c7d{n}": (False, "/*"),
    }
    pages, labels, expected = [], [], []
    for pattern, (good, template) in url_patterns.items():
        for i in range(26):
            pages.append((len(pages), pattern.format(n=i, word=chr(ord("a") + i) * 3)))
            expected.append((len(expected), template, "allow" if good else "block"))
            if i < 12:
                # Flip one label per URL pattern to add noise.
                labels.append((len(pages) - 1, good != (i == 0)))
    # A single negative label is not enough to block a host.
    pages.append((999, "http://tiny.example/"))
    labels.append((999, False))

    result = UrlFilter().judge(
        documents(spark, pages, PAGES), spark.createDataFrame(labels, LABELS)
    )

    assert to_sorted_rows(
        result.select("page_id", "template", "verdict")
    ) == to_sorted_rows([*expected, (999, "/", "allow")])


def reference_url_tree(urls, template, purity):
    """Recursively yield (page_id, template, purity) for ``urls`` given as (page_id, remaining segments, label)."""

    def group_urls_by(key):
        groups = defaultdict(list)
        for url in urls:
            groups[key(url)].append(url)
        return groups

    def get_labels(group):
        return [good for *_, good in group if good is not None]

    def get_child_key(url):
        return (
            None
            if not url[1]
            else url[1][0] if segment_counts[url[1][0]] >= 3 or not url[1][0] else "*"
        )

    def differs_significantly(child_labels):
        mean = sum(labels) / max(len(labels), 1)
        variance = (
            mean
            * (1 - mean)
            * len(child_labels)
            * (1 - len(child_labels) / max(len(labels), 1))
        )
        return (
            variance > 0
            and abs(sum(child_labels) - len(child_labels) * mean) > 2.58 * variance**0.5
        )

    segment_counts = Counter(url[1][0] for url in urls if url[1])
    labels = get_labels(urls)
    children = {
        name: get_labels(group)
        for name, group in group_urls_by(get_child_key).items()
        if name is not None
    }
    merged = {
        name
        for name, child_labels in children.items()
        if len(children) > 1 and not differs_significantly(child_labels)
    }
    for name, group in group_urls_by(
        lambda url: "{any}" if get_child_key(url) in merged else get_child_key(url)
    ).items():
        group_labels = get_labels(group)
        smoothed = (
            purity
            if len(group_labels) == len(labels)
            else (sum(group_labels) + 8 * purity) / (len(group_labels) + 8)
        )
        if name is None:
            yield from ((page_id, template, smoothed) for page_id, *_ in group)
        else:
            yield from reference_url_tree(
                [(key, segments[1:], good) for key, segments, good in group],
                f"{template}/{name}",
                smoothed,
            )


def test_templates_and_purities_match_reference_on_random_sites(spark):
    rng, rows = random.Random(4), []
    for page_id in range(3000):
        rare_segment = "".join(rng.choices("ghijklmnop", k=4))
        path = "".join(
            f"/{rng.choice(['news', 'shop', 'junk', '', rare_segment, page_id])}"
            for _ in range(rng.randrange(9))
        )
        good = rng.choice([None, rng.random() < (0.1 if "junk" in path else 0.9)])
        rows.append(
            (page_id, rng.choice(["a.example", "a.example", "b.example"]), path, good)
        )
    pages = documents(
        spark,
        [(page_id, f"http://{host}{path}") for page_id, host, path, _ in rows],
        PAGES,
    )

    result = sorted(
        UrlFilter()
        .judge(pages, spark.createDataFrame([row[::3] for row in rows], LABELS))
        .collect()
    )

    all_labels = [good for *_, good in rows if good is not None]
    expected = []
    for site in ("a.example", "b.example"):
        urls = [
            (key, re.sub(r"\d+", "*", path).split("/")[1:], good)
            for key, host, path, good in rows
            if host == site
        ]
        site_labels = [good for *_, good in urls if good is not None]
        expected += reference_url_tree(
            urls,
            "",
            (sum(site_labels) + 8 * sum(all_labels) / len(all_labels))
            / (len(site_labels) + 8),
        )
    _, templates, purities = zip(*sorted(expected), strict=True)
    assert (
        tuple(row.template for row in result) == templates and len(set(templates)) > 20
    )
    assert [row.purity for row in result] == pytest.approx(purities)


def test_blocks_spam_directory_at_any_depth(spark):
    cases = [
        (depth, directory) for depth in (2, 6, 49) for directory in ("spam", "news")
    ] * 30
    urls = [
        f"http://site{depth}.example{'/a' * depth}/{directory}/{n}"
        for n, (depth, directory) in enumerate(cases)
    ]
    labels = spark.createDataFrame(
        [(n, directory == "news") for n, (_, directory) in enumerate(cases[:120])],
        LABELS,
    )

    result = UrlFilter().judge(documents(spark, list(enumerate(urls)), PAGES), labels)

    assert [row.verdict for row in sorted(result.collect())] == ["block", "allow"] * 90


def test_empty_table(spark):
    assert (
        UrlFilter()
        .judge(documents(spark, [], PAGES), spark.createDataFrame([], LABELS))
        .collect()
        == []
    )


def test_query_rule_verdicts_match_reference_sql(spark, dirty_tables):
    result = queries.url_filters(spark, dirty_tables)
    rule_verdicts = result.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )

    assert_matches_sql(
        rule_verdicts.toArrow(), queries.URL_RULE_VERDICTS_SQL, dirty_tables
    )

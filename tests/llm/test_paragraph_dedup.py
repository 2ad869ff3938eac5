import random
from itertools import combinations

import pytest

from payladder.llm import queries
from payladder.llm.paragraph_dedup import ParagraphDedup, tune_bands
from payladder.llm.prefix_filter import split_skewed_buckets
from tests.llm.texts import (
    to_sorted_rows,
    components,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_prose,
    seniority,
    read_table_rows,
    split_words,
)


def reference_paragraph_dedup(rows):
    """Yield (doc_id, remaining words) using all-pairs paragraph comparison and an index of all 50-word windows."""
    rows = sorted(rows, key=lambda row: seniority(row[0]))
    lines = [
        [tuple(split_words(line)) for line in (text or "").split("\n")]
        for _, text in rows
    ]
    first_doc_ids = {}
    for (doc_id, _), doc_lines in zip(rows, lines, strict=True):
        first_doc_ids.update(
            {
                line: doc_id
                for line in doc_lines
                if len(line) >= 20 and line not in first_doc_ids
            }
        )
    paragraphs = list(first_doc_ids)
    shingles = [
        {hash(line[start : start + 5]) for start in range(len(line) - 4)}
        for line in paragraphs
    ]

    def is_similar(i, j):
        a, b = shingles[i], shingles[j]
        return (
            4 * len(a) <= 5 * len(b)
            and not a.isdisjoint(b)
            and 5 * len(a & b) >= 4 * len(a | b)
        )

    groups = components(list(range(len(paragraphs))), is_similar)
    paragraph_owners = {
        paragraphs[index]: first_doc_ids[paragraphs[min(group)]]
        for index, group in groups.items()
    }
    window_owners = {}
    for (doc_id, _), doc_lines in zip(rows, lines, strict=True):
        words = [word for line in doc_lines for word in line]
        removal_mask = [
            paragraph_owners.get(line, doc_id) != doc_id
            for line in doc_lines
            for _ in line
        ]
        for start in range(len(words) - 49):
            if (
                window_owners.setdefault(hash(tuple(words[start : start + 50])), doc_id)
                != doc_id
            ):
                removal_mask[start : start + 50] = [True] * 50
        yield doc_id, [
            word
            for word, removed in zip(words, removal_mask, strict=True)
            if not removed
        ]


def test_tune_bands_maximizes_rows_per_band_at_target_recall():
    bands, rows = tune_bands(0.8, 0.999, 64)

    assert (bands, rows) == (14, 4)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999
    assert tune_bands(1.0, 0.999, 8) == (1, 8)
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.1, 0.999, 4)


def test_removes_duplicate_paragraphs_and_passages(spark):
    shared = generate_prose(1, 49)
    passage = generate_prose(2, 50)
    short = generate_prose(3, 19)
    before = generate_prose(4, 40)
    after = generate_prose(5, 40)
    rows = [
        (1, f"{shared}\n{short}\n{generate_prose(6, 60)} {passage}\n{shared}"),
        # One edit gives a Jaccard similarity of 40/50, exactly the threshold; two edits fall below it.
        (2, f"first\n{replace_words(shared, 20)}\n{short}"),
        (3, replace_words(shared, 10, 30, word="yyy")),
        # Matches document 1 only transitively, through document 2.
        (4, f"{replace_words(shared, 20, 40)}\n"),
        (5, f"{before} {passage}\n{after}"),
        (
            6,
            f"{generate_prose(7, 40)} {passage.rpartition(' ')[0]} {generate_prose(8, 40)}",
        ),
        (7, None),
    ]
    docs = documents(spark, rows)

    cleaned = ParagraphDedup().clean(docs)

    assert cleaned.columns == docs.columns
    assert dict(cleaned.select("doc_id", "text").collect()) == {
        1: rows[0][1],
        2: f"first\n{short}",
        3: rows[2][1],
        5: f"{before}\n{after}",
        6: rows[5][1],
        7: "",
    }
    paragraph_removals = (
        ParagraphDedup()
        .removals(docs)
        .filter("paragraph_bytes > 0")
        .select("doc_id", "paragraph_bytes")
    )
    assert dict(paragraph_removals.collect()) == {
        2: len(replace_words(shared, 20).encode()) + 1,
        4: len(rows[3][1].encode()),
    }


def test_removes_inline_passages_at_any_offset_and_preserves_surrounding_words(spark):
    passages = {seed: generate_prose(seed, 45 + seed % 20) for seed in range(200)}
    contexts = {
        seed: (
            f"{generate_prose(1000 + seed, seed % 70)} open",
            f"close {generate_prose(2000 + seed, 60)}",
        )
        for seed in passages
    }
    sources = [
        (seed, f"{generate_prose(3000 + seed, 60)} {passage}")
        for seed, passage in passages.items()
    ]
    duplicates = [
        (1000 + seed, f" {passage} ".join(contexts[seed]))
        for seed, passage in passages.items()
    ]

    actual = dict(
        ParagraphDedup()
        .removals(documents(spark, sources + duplicates))
        .select("doc_id", "text")
        .collect()
    )

    expected_changes = {
        1000 + seed: " ".join(contexts[seed])
        for seed, passage in passages.items()
        if len(split_words(passage)) >= 50
    }
    assert actual == dict(sources + duplicates) | expected_changes
    with pytest.raises(ValueError, match="at least one shingle"):
        ParagraphDedup(passage_words=4)


def test_handles_skewed_buckets_and_edge_case_rows(spark):
    template = generate_prose(1, 45)
    boilerplate = generate_prose(2, 40)
    rows = [
        (500 - seed, replace_words(template, seed % 5, word=f"w{seed}"))
        for seed in range(60)
    ]
    rows += [
        (seed, f"{boilerplate} {generate_prose(seed, 1 + seed % 9)}")
        for seed in range(100, 160)
    ]
    rows += make_edge_case_rows()

    result = ParagraphDedup(chunk_size=8).removals(documents(spark, rows)).collect()

    assert to_sorted_rows(
        (row.doc_id, split_words(row.text)) for row in result
    ) == to_sorted_rows(reference_paragraph_dedup(rows))


def make_templated_paragraph(seed, n_choices):
    """Generate a paragraph by filling six slots of a fixed template with random values."""
    rng = random.Random(seed)
    words = generate_prose(1, 100).split()
    for slot in range(10, 100, 15):
        words[slot] = f"value{rng.randrange(n_choices)}"
    return " ".join(words)


def test_finds_all_near_duplicates_among_templated_paragraphs(spark):
    rows = [(seed, make_templated_paragraph(seed, 10)) for seed in range(500)]

    result = ParagraphDedup(chunk_size=8).removals(documents(spark, rows)).collect()

    assert to_sorted_rows(
        (row.doc_id, split_words(row.text)) for row in result
    ) == to_sorted_rows(reference_paragraph_dedup(rows))
    assert 100 < sum(not row.text for row in result) < 400


def test_split_skewed_buckets_preserves_similar_pairs_and_prunes_candidates(spark):
    rng = random.Random(2)
    sets = [
        {*range(-9, 0), *(100 * slot + rng.randrange(8) for slot in range(6))}
        for _ in range(700)
    ]
    rows = [
        (0, member, member % 7 > 0, 13.0, list(elements))
        for member, elements in enumerate(sets)
    ]
    skewed_df = spark.createDataFrame(
        rows, ["bucket", "member", "probing", "needed", "elements"]
    )

    entries = split_skewed_buckets(
        skewed_df, skewed_df.select("member", "elements"), chunk_size=16
    ).collect()

    buckets = [
        {entry.bucket for entry in entries if entry.member == member}
        for member in range(len(sets))
    ]
    pairs = [(i, j) for i, j in combinations(range(len(sets)), 2) if i % 7 or j % 7]
    candidate_pairs = {(i, j) for i, j in pairs if buckets[i] & buckets[j]}
    assert {(i, j) for i, j in pairs if len(sets[i] & sets[j]) >= 13} <= candidate_pairs
    assert len(candidate_pairs) < len(pairs) / 8


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert [
        row.text for row in ParagraphDedup().clean(documents(spark, rows)).collect()
    ] == [""] * len(rows)


def test_query_on_generated_documents(spark, tables):
    small_tables = tables.replace("sf0.01", "sf0.001")

    result = queries.substring_dedup(spark, small_tables).collect()

    expected = reference_paragraph_dedup(
        read_table_rows(small_tables, "documents", "doc_id", "text")
    )
    assert to_sorted_rows(
        (row.doc_id, split_words(row.text)) for row in result
    ) == to_sorted_rows(expected)
    assert all((row.n_removed > 0) == (row.n_spans > 0) for row in result)

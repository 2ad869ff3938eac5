import random
from collections import Counter

import pytest

from payladder.llm import queries
from payladder.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    QualityRule,
    score_quality,
)
from tests.comparing import get_physical_plan
from tests.llm.texts import (
    to_sorted_rows,
    documents,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_reference(spark):
    repeated_text = generate_prose(1, 15)
    rows = [
        (1, f"{repeated_text} {generate_prose(2, 70)} {repeated_text}"),
        (2, f"{repeated_text}\n{generate_prose(2, 69)}\t{repeated_text}"),
        (3, generate_prose(3, 19)),
        (4, generate_prose(3, 20)),
        (5, "a " * 8),
        (6, "a " * 9),
        (7, "x\n \n \nx\nx \nx\r\n\n\n<#*$%&|>"),
        *make_edge_case_rows(),
    ]

    scored = score_quality(documents(spark, rows)).collect()

    assert to_sorted_rows(
        [row[name] for name in BASE_COLUMNS] for row in scored
    ) == to_sorted_rows(reference_quality_metrics(*row) for row in rows)
    assert {
        row.doc_id: row.base_failed for row in scored if row.doc_id in (1, 2, 3, 4)
    } == {1: 0, 2: 1, 3: 1, 4: 0}
    assert not any(row.kept for row in scored if row.base_failed)


def test_accuracies_are_recovered_without_labels():
    rng = random.Random(3)
    accuracies = (0.98, 0.9, 0.8, 0.7, 0.5)
    pattern_counts = Counter()
    for _ in range(30_000):
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[
            tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)
        ] += 1

    model = LabelModel.fit(pattern_counts, len(accuracies))

    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.02)
    assert model.probability((GOOD, ABSTAIN, BAD, BAD, BAD)) > 0.5


def test_noisy_rule_is_outvoted(spark):
    rows = [(seed, generate_prose(seed, 60 + seed)) for seed in range(80)]
    rows += [
        (seed, generate_prose(seed, seed).upper().replace(" ", "$$$ "))
        for seed in range(100, 120)
    ]
    rules = [
        QualityRule("symbols", bad="n_symbols > 10", good="true"),
        QualityRule("capitals", bad="n_capitals > 50", good="true"),
        QualityRule("letters", bad="n_letters < 0.8 * word_chars", good="true"),
        QualityRule("noise", bad="n_words % 2 = 0", good="true"),
    ]

    scored = score_quality(documents(spark, rows), rules).collect()

    assert {row.doc_id for row in scored if row.kept} == set(range(80))
    assert any(row.kept and row.votes["noise"] == BAD for row in scored)


def test_keeps_all_documents_in_clean_corpus(spark):
    clean_docs = documents(spark, [(n, generate_prose(n, 30 + n)) for n in range(200)])

    assert all(row.kept for row in score_quality(clean_docs).collect())


def test_empty_table(spark):
    assert score_quality(documents(spark, [])).collect() == []


def test_query_agrees_with_held_out_labels(spark, dirty_tables):
    result = queries.quality_rules(spark, dirty_tables)
    scored = {row.doc_id: row for row in result.collect()}

    expected = [
        reference_quality_metrics(*row)
        for row in read_table_rows(dirty_tables, "documents", "doc_id", "text")
    ]
    assert to_sorted_rows(
        [row[name] for name in BASE_COLUMNS] for row in scored.values()
    ) == to_sorted_rows(expected)
    labels = [
        (scored[doc_id], quality)
        for doc_id, quality in read_table_rows(
            dirty_tables, "labels", "doc_id", "quality"
        )
    ]
    correct = [
        row.kept == quality
        for row, quality in labels
        if quality is not None and not row.base_failed
    ]
    assert sum(correct) >= 0.98 * len(correct)
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Pandas")
    )

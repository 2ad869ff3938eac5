import re
import string
import tracemalloc
from collections import Counter
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
import pytest

from payladder.llm.corpus import read_table
from payladder.llm.importance import ImportanceResampler, find_rejection_threshold
from payladder.llm.workers import aggregate_counts
from tests.llm.texts import (
    to_sorted_rows,
    documents,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def make_corpus():
    """Build a corpus in which every fifth document is garbled and every seventh ends in synthetic toxic words."""
    texts = [
        generate_prose(n, 60 + n % 90) + ("" if n % 7 else " snarf and blorg")
        for n in range(400)
    ]
    return [
        (n, text.replace(" ", " " if n % 5 else "### ")) for n, text in enumerate(texts)
    ]


def make_labels(count):
    return [(n, int(n % 5 > 0), int(n % 7 == 0)) for n in range(count)]


@pytest.mark.parametrize("long", [{}, {3: 600_000, 4: 300_000}])
def test_log_weights_match_reference_ngram_count_ratios(spark, long):
    rng = np.random.default_rng(2)
    punctuation = re.escape(string.punctuation)
    words = ["sun,", "moon", "a-b", "stärn!?", "Sun"]
    texts = [
        " ".join(rng.choice(words[n % 3 :], long.get(n, 5 + n))) for n in range(30)
    ]
    labels_df = spark.createDataFrame(
        [(n, 1, 0) for n in range(0, 30, 3)], LABELS_SCHEMA
    )

    weighted_rows = sorted(
        ImportanceResampler()
        .weigh(documents(spark, list(enumerate(texts))), labels_df)
        .collect()
    )

    tokens = [
        re.findall(f"[{punctuation}]+|[^ {punctuation}]+", text) for text in texts
    ]
    ngram_counts = [
        Counter([*doc_tokens, *pairwise(doc_tokens)]) for doc_tokens in tokens
    ]
    raw_counts = sum(ngram_counts, Counter())
    target_counts = sum(ngram_counts[::3], Counter())
    for row, doc_counts in zip(weighted_rows, ngram_counts, strict=True):
        leave_one_out_counts = (
            target_counts if row.doc_id % 3 else target_counts - doc_counts
        )
        log_ratios = (
            log(
                (leave_one_out_counts[ngram] + 2)
                / (raw_counts[ngram] * target_counts.total() / raw_counts.total() + 2)
            )
            for ngram in doc_counts.elements()
        )
        assert (row.n_grams, row.log_weight) == (
            doc_counts.total(),
            pytest.approx(sum(log_ratios)),
        )


def test_peak_memory_is_bounded_for_very_long_text():
    texts = pa.array([f"{generate_prose(1, 4000)} ".encode() * 1000])

    tracemalloc.start()
    try:
        ngrams, words = ImportanceResampler()._bags(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert (words.times.sum(), ngrams.times.sum()) == (4_363_000, 2 * 4_363_000 - 1)
    assert peak_bytes < 2 * texts.nbytes + (80 << 20)


def test_aggregate_counts_sums_any_integer_width_across_tasks(spark):
    counts_per_row = np.array([0, 0, 0, 1, 255, 256, 2**16, 2**32, 2**55]).repeat(115)

    def sum_counts(df):
        return aggregate_counts(
            df, lambda batch: len(batch) * counts_per_row, len(counts_per_row)
        ).tolist()

    assert sum_counts(spark.range(7, numPartitions=5)) == (7 * counts_per_row).tolist()
    assert sum_counts(spark.range(0)) == [0] * len(counts_per_row)


def test_selection_generalises_to_unlabelled_documents(spark):
    docs_df = documents(spark, [*make_corpus(), *make_edge_case_rows()])
    labels_df = spark.createDataFrame(
        [*make_labels(200), (None, 1, 0), (301, None, None), (0, 1, None)],
        LABELS_SCHEMA,
    )

    selected_df = ImportanceResampler(max_labels=150).select(docs_df, labels_df)

    selected_ids = [row.doc_id for row in selected_df.collect()]
    assert selected_df.columns == docs_df.columns
    assert {n for n in selected_ids if n in range(400)} == {
        n for n in range(400) if n % 5 and n % 7
    }
    assert (selected_ids.count(9006), selected_ids.count(None)) == (2, 1)
    assert not {9001, 9002, 9003} & set(selected_ids)


def test_keep_share_selects_gumbel_top_k(spark):
    docs_df = documents(spark, make_corpus())
    labels_df = spark.createDataFrame(make_labels(100), LABELS_SCHEMA)
    resampler = ImportanceResampler(keep_share=0.25)

    weighted_rows = sorted(
        resampler.weigh(docs_df, labels_df).collect(), key=lambda row: -row.draw
    )

    assert [row.kept for row in weighted_rows] == [True] * 100 + [False] * 300
    noise = np.array([row.draw - row.log_weight for row in weighted_rows])
    assert (noise.mean(), noise.std()) == pytest.approx(
        (np.euler_gamma, np.pi / 6**0.5), abs=0.2
    )
    repartitioned_df = resampler.weigh(docs_df.repartition(5), labels_df).select(
        "doc_id", "kept"
    )
    assert to_sorted_rows(repartitioned_df) == to_sorted_rows(
        (row.doc_id, row.kept) for row in weighted_rows
    )


def test_rejection_threshold_favours_keeping_good_documents():
    scores = np.array([1.0, 2, 3, 4, 5, 6])
    is_good = np.array([False, True, False, False, True, True])

    assert find_rejection_threshold(scores, is_good, caution=1) == 4.5
    assert find_rejection_threshold(scores, is_good, caution=10) == 1.5
    assert find_rejection_threshold(scores, np.ones(6, bool), caution=1) is None


def test_keeps_all_non_blank_documents_when_labels_are_empty(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "### ###"), (3, " ")])

    assert to_sorted_rows(
        ImportanceResampler()
        .select(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
        .select("doc_id")
    ) == [(1,), (2,)]


def test_empty_table(spark):
    assert (
        ImportanceResampler()
        .select(
            documents(spark, []), spark.createDataFrame(make_labels(9), LABELS_SCHEMA)
        )
        .isEmpty()
    )


def test_accuracy_on_held_out_labels(spark, tables):
    train_labels_df = read_table(spark, tables, "labels").filter("doc_id % 3 > 0")
    weighted_df = ImportanceResampler().weigh(
        read_table(spark, tables, "documents"), train_labels_df
    )

    is_selected = dict(weighted_df.select("doc_id", "kept").collect())
    held_out = [
        row
        for row in read_table_rows(tables, "labels", "doc_id", "quality", "toxic")
        if row[0] % 3 == 0
    ]
    assert (
        np.mean(
            [
                is_selected[doc_id]
                for doc_id, quality, toxic in held_out
                if quality and not toxic
            ]
        )
        >= 0.97
    )
    assert (
        np.mean([is_selected[doc_id] for doc_id, quality, _ in held_out if not quality])
        <= 0.1
    )
    assert (
        np.mean([is_selected[doc_id] for doc_id, _, toxic in held_out if toxic]) <= 0.4
    )

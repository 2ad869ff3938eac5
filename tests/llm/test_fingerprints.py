from collections import Counter
from hashlib import sha256
from math import exp, floor, log
from statistics import mean

import pytest
from xxhash import xxh64_intdigest

from payladder.llm.fingerprints import (
    compare_revisions,
    fingerprint_documents,
    estimate_similarity,
)
from tests.comparing import get_physical_plan
from tests.llm.texts import (
    to_sorted_rows,
    documents,
    make_edge_case_rows,
    generate_prose,
    seniority,
    split_words,
)


def generalised_jaccard(left, right):
    left_weights, right_weights = (
        Counter({w: 1 + log(n) for w, n in Counter(split_words(text)).items()})
        for text in (left, right)
    )
    return (left_weights & right_weights).total() / (
        left_weights | right_weights
    ).total()


def agreement(left, right):
    return mean(
        left[offset : offset + 4] == right[offset : offset + 4]
        for offset in range(0, len(left), 4)
    )


def reference_fingerprint(text):
    """Compute a weighted MinHash one sample at a time, following the consistent weighted sampling paper."""

    def hash_int(value):
        return xxh64_intdigest(value.to_bytes(8, "little"), 42)

    def to_uniform(bits, shift, width):
        return ((bits >> shift) % 2**width + 0.5) / 2**width

    def draw_candidate(term_hash, weight, sample_index):
        hash_a = hash_int(term_hash ^ 2 * sample_index)
        hash_b = hash_int(term_hash ^ 2 * sample_index + 1)
        r = -log(to_uniform(hash_a, 0, 21) * to_uniform(hash_a, 21, 21))
        beta = to_uniform(hash_a, 42, 22)
        c = -log(to_uniform(hash_b, 0, 32) * to_uniform(hash_b, 32, 32))
        t = floor(log(weight) / r + beta)
        return c / (exp(r * (t - beta)) * exp(r)), hash_int(hash_b ^ t) % 2**16

    term_counts = Counter(
        xxh64_intdigest(word.encode(), xxh64_intdigest(bytes(4), 42))
        for word in split_words(text.lower())
    )
    weights = {
        term_hash: 1 + log(count) for term_hash, count in term_counts.items()
    } or {0: 1}
    return "".join(
        f"{min(draw_candidate(*item, sample_index) for item in weights.items())[1]:04x}"
        for sample_index in range(32)
    )


def test_compare_revisions_matches_reference_and_preserves_all_rows(spark):
    rows = [
        (doc_id, text, text and text[: len(text) // 2])
        for doc_id, text in [*make_edge_case_rows(), *[(3, generate_prose(3, 40))] * 3]
    ]

    result_df = compare_revisions(
        documents(spark, rows, "doc_id bigint, text string, edited string")
    )

    revisions = [(doc_id, text or "", edited or "") for doc_id, text, edited in rows]
    revisions.sort(
        key=lambda row: (
            -seniority(row[0]),
            xxh64_intdigest(row[1].encode(), 42) ^ 2**63,
        )
    )
    fingerprints = {
        text: reference_fingerprint(text) for row in revisions for text in row[1:]
    }
    expected = []
    for (doc_id, text, edited), (_, next_text, _) in zip(
        revisions, revisions[1:] + revisions[:1], strict=True
    ):
        similarities = (
            agreement(fingerprints[text], fingerprints[other])
            for other in (edited, next_text)
        )
        expected.append(
            (
                doc_id,
                len(text),
                sha256(edited.encode()).hexdigest(),
                fingerprints[text],
                fingerprints[edited],
                *similarities,
            )
        )
    assert to_sorted_rows(result_df) == to_sorted_rows(expected)


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    # The first pair has the same words and differs only in weights. Each trial uses a distinct vocabulary.
    pairs = [
        ("a " * 40 + "b c", "a b " + "c " * 9),
        ("a b c d", "c d e f"),
        ("a a a b", "a a b b b b c"),
        ("a", "b"),
    ]
    rows = [
        (pair_index, trial, side, " ".join(f"{word}{trial}" for word in text.split()))
        for pair_index, pair in enumerate(pairs)
        for trial in range(300)
        for side, text in enumerate(pair)
    ]
    docs_df = spark.createDataFrame(rows, "kind int, trial int, side int, text string")

    fingerprints = {
        row[:3]: row.fingerprint
        for row in fingerprint_documents(docs_df, ["kind", "trial", "side"]).collect()
    }

    for pair_index, pair in enumerate(pairs):
        collision_rate = mean(
            agreement(
                fingerprints[pair_index, trial, 0], fingerprints[pair_index, trial, 1]
            )
            for trial in range(300)
        )
        assert collision_rate == pytest.approx(generalised_jaccard(*pair), abs=0.015)


def test_fingerprints_for_equal_bags_of_words_and_edge_cases(spark):
    rows = [
        (1, generate_prose(1, 200)),
        (2, generate_prose(1, 200).upper().replace(" ", "\n")),
        *make_edge_case_rows(),
    ]

    result_df = fingerprint_documents(documents(spark, rows))

    fingerprints = dict(result_rows := result_df.collect())
    assert len(result_rows) == len(set(rows))
    assert {len(value) for value in fingerprints.values()} == {128}
    assert fingerprints[1] == fingerprints[2] != fingerprints[9004]
    assert (
        fingerprints[9001]
        == fingerprints[9002]
        == fingerprints[9003]
        != fingerprints[9005]
    )
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("EvalPython", "Arrow", "Pandas")
    )


def test_estimate_similarity_compares_whole_samples(spark):
    pair_df = spark.createDataFrame(
        [("0001000200030004", "0001000f00030004")], "one string, two string"
    )

    assert tuple(
        pair_df.select(
            estimate_similarity("one", "two"), estimate_similarity("one", "one")
        ).first()
    ) == (0.75, 1.0)


def test_empty_table(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []

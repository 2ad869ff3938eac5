from hashlib import sha256
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from payladder.llm import queries
from payladder.llm.arrays import sizes_to_offsets
from payladder.llm.suffix_array import build_suffix_arrays
from payladder.llm.suffix_dedup import LANE_BYTES, remove_duplicate_substrings
from tests.llm.texts import (
    to_sorted_rows,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_prose,
    seniority,
    read_table_rows,
)


def reference_suffix_dedup(rows, length):
    """Yield (doc_id, size, kept bytes, removed spans) using an index of all windows of ``length`` bytes."""
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in sorted(rows, key=lambda row: seniority(row[0]))
    ]
    window_owners = {}
    for doc_id, data in texts:
        removal_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if window_owners.setdefault(data[start : start + length], doc_id) != doc_id:
                removal_mask[start : start + length] = True
        spans = [
            list(positions)
            for removed, positions in groupby(
                range(len(data)), removal_mask.tolist().__getitem__
            )
            if removed
        ]
        yield doc_id, len(data), np.frombuffer(data, np.uint8)[
            ~removal_mask
        ].tobytes(), [(s[0], s[-1] + 1) for s in spans]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("ab\x00", min_size=1, max_size=60).map(str.encode)
        | st.binary(min_size=1),
        max_size=6,
    )
)
@example(
    [
        b"a" * 300,
        b"ab" * 200,
        b"ba" * 200 + b"c",
        bytes(range(256)),
        b"abaababaabaababaababa" * 9,
    ]
)
def test_suffix_arrays_equal_sorted_suffixes(lanes):
    data = b"".join(lanes)
    offsets = sizes_to_offsets(np.array([len(lane) for lane in lanes], int))
    expected = []
    for start, end in pairwise(offsets):
        expected += sorted(range(start, end), key=lambda position: data[position:end])

    assert (
        build_suffix_arrays(np.frombuffer(data, np.uint8), offsets).tolist() == expected
    )


@pytest.mark.parametrize(
    ("length", "lane_bytes"), [(50, LANE_BYTES), (50, 300), (13, LANE_BYTES)]
)
def test_substring_removal_matches_reference(spark, length, lane_bytes):
    original = generate_prose(1, 400)
    boilerplate = generate_prose(2, 14)
    digits = "".join(map(str, range(10, 60)))
    rows = [
        (5, original),
        (3, replace_words(original, 30, 31, 200)),
        (8, original),
        (10, digits),
        (11, f"<{digits[:49]}>"),
        (12, f"({digits[20:70]})"),
        (13, digits[:25]),
        (14, digits[25:50]),
        (15, digits[50:] + digits[:50]),
        (16, "ab" * 500),
        (17, "ba" * 40),
        *(
            (
                100 + seed,
                f"{generate_prose(100 + seed, 8)} {boilerplate} {generate_prose(300 + seed, 8)}",
            )
            for seed in range(120)
        ),
        *make_edge_case_rows(),
    ]

    result = remove_duplicate_substrings(
        documents(spark, rows), length, lane_bytes
    ).collect()

    actual = [
        (row.doc_id, row.n_bytes, bytes(row.kept), list(map(tuple, row.removed)))
        for row in result
    ]
    assert to_sorted_rows(actual) == to_sorted_rows(
        reference_suffix_dedup(rows, length)
    )
    assert {(row.block, row.document) for row in result} == {("mine", "mine")}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_removes_nothing_from_empty_null_or_short_input(spark, rows):
    assert [
        row.removed
        for row in remove_duplicate_substrings(documents(spark, rows)).collect()
    ] == [[]] * len(rows)


def test_query_on_generated_documents(spark, dirty_tables):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, kept_bytes, spans in reference_suffix_dedup(
            read_table_rows(dirty_tables, "documents", "doc_id", "text"), 50
        )
    ]

    assert to_sorted_rows(
        queries.suffix_array_dedup(spark, dirty_tables)
    ) == to_sorted_rows(expected)

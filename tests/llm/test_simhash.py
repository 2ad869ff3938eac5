import random
import re
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from payladder.llm import queries
from payladder.llm.pigeonhole import (
    allocate_thresholds,
    choose_partition_count,
    partition_bits,
    find_hamming_edges,
)
from payladder.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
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


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def within(distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= distance


def reference_simhash_clusters(rows):
    codes = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = components(list({code for _, code in codes}), within(3))
    for doc_id, code in codes:
        yield doc_id, code, min(
            (
                other_id
                for other_id, other_code in codes
                if groups[other_code] is groups[code]
            ),
            key=seniority,
        )


@pytest.mark.parametrize(
    ("partitions", "distance", "chunk_size"),
    [(None, 3, 512), (4, 3, 3), (3, 3, 512), (2, 2, 512)],
)
def test_hamming_edges_give_same_components_as_brute_force(
    spark, partitions, distance, chunk_size
):
    rng = random.Random(7)
    # Half of the codes share their low 24 bits, which skews one bit partition and makes the thresholds unequal.
    codes = [
        rng.getrandbits(40) << 24 | rng.getrandbits(24) * (i % 2) for i in range(800)
    ]
    for _ in range(800):
        codes.append(
            rng.choice(codes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    signed_codes = list({code - (code >> 63 << 64) for code in codes})

    members = spark.createDataFrame([(code,) for code in signed_codes], "member bigint")
    edges = {
        frozenset(edge)
        for edge in find_hamming_edges(
            members, distance, partitions, chunk_size
        ).collect()
    }

    actual = components(signed_codes, lambda a, b: frozenset((a, b)) in edges)
    expected = components(signed_codes, within(distance))
    assert {code: min(group) for code, group in actual.items()} == {
        code: min(group) for code, group in expected.items()
    }


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).exponential(size=(3, 5, 40)).cumsum(axis=1)

    thresholds = allocate_thresholds(costs, 3)

    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()
    for code in range(40):
        candidate_costs = [
            costs[range(3), allocation, code].sum()
            for allocation in product(range(5), repeat=3)
            if sum(allocation) == 4
        ]
        assert costs[range(3), thresholds[:, code] + 1, code].sum() == pytest.approx(
            min(candidate_costs)
        )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(2).integers(0, 2, (2000, 64))
    bits[:, ::4] = bits[:, :1]

    partitions = partition_bits(bits.T @ bits, len(bits), 4)

    assert sorted(partitions[0]) == list(range(0, 64, 4))
    assert sorted(np.concatenate(partitions)) == list(range(64))


def test_partition_count_decreases_as_code_count_grows():
    assert [
        choose_partition_count(n_codes, 3) for n_codes in (0, 10**6, 2 * 10**7, 10**11)
    ] == [4, 4, 3, 2]


def test_groups_near_duplicates_and_keeps_one_per_group(spark):
    original = generate_prose(1, 3000)
    rows = [(50 - i, replace_words(original, 40 * i)) for i in range(30)]
    rows += [
        (60, "One two"),
        (61, "one \n TWO"),
        (62, "É"),
        (63, "é"),
        (None, generate_prose(3, 40)),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    expected = list(reference_simhash_clusters(rows))

    groups = find_near_duplicate_groups(docs).collect()
    deduplicated = drop_near_duplicates(docs)

    assert to_sorted_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    ) == to_sorted_rows(expected)
    assert deduplicated.columns == docs.columns
    # ID 9007 has two distinct texts, and each is the representative of its own group.
    assert to_sorted_rows(deduplicated.select("doc_id")) == to_sorted_rows(
        [*{(group,) for _, _, group in expected}, (9007,)]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_on_generated_documents(spark, dirty_tables):
    expected = reference_simhash_clusters(
        read_table_rows(dirty_tables, "documents", "doc_id", "text")
    )

    assert to_sorted_rows(
        queries.simhash_near_dedup(spark, dirty_tables)
    ) == to_sorted_rows((i, f"{c:016x}", g) for i, c, g in expected)

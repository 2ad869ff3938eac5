from collections import Counter
from fractions import Fraction
from itertools import cycle
from math import comb, prod

import numpy as np
import pytest

from payladder.llm import queries
from payladder.llm.mixing import (
    SourceMixer,
    assign_cyclic_weights,
    sample_hypergeometric,
    split_quotas,
)
from tests.llm.texts import (
    to_sorted_rows,
    documents,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
    split_words,
)

SCHEMA = "doc_id bigint, text string, source string"


@pytest.mark.parametrize(
    ("sizes", "weights", "budget", "targets"),
    [
        ([10, 100, 290], [5, 2, 1], 1.5, [20, 200, 380]),
        ([100, 100, 0, 200], [3, 1, 5, 0], 0.25, [75, 25, 0, 0]),
        ([10, 20], [1, 1], 5, [20, 40]),
    ],
)
def test_redistributes_excess_until_no_target_exceeds_its_cap(
    spark, sizes, weights, budget, targets
):
    docs_df = documents(
        spark, [(n, "word " * size, f"s{n}") for n, size in enumerate(sizes)], SCHEMA
    )

    mixture = SourceMixer(budget, max_epochs=2).mix(
        docs_df, {f"s{n}": weight for n, weight in enumerate(weights)}
    )

    assert to_sorted_rows(mixture.sizes.select("doc_id", "target")) == list(
        enumerate(targets)
    )


def test_split_quotas_assigns_exact_disjoint_ranges_to_balanced_shards():
    quotas = np.array([60_000, 0, 30_000, 10_001])

    shards = list(split_quotas(quotas, 1000, range(1000), seed=1))

    offsets, counts = (
        np.array([shard[field_index] for shard in shards]) for field_index in (1, 2)
    )
    assert (counts.sum(axis=0) == quotas).all()
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert set(counts.sum(axis=1)) == {100, 101}
    assert counts[:, 0].var() == pytest.approx(100 * 0.6 * 0.4, rel=0.15)
    assert [
        shard_counts.tolist()
        for _, _, shard_counts in split_quotas(quotas, 1000, range(317, 420), 1)
    ] == counts[317:420].tolist()


def test_samples_follow_hypergeometric_distribution_with_and_without_pools():
    counts = np.array([3, 0, 2, 3])
    pool_totals = np.array([5, 3])
    num_trials = 3000

    def sample_by_pool(seed):
        pools = enumerate((counts[:3], counts[3:]))
        first_shard_counts = [
            next(
                split_quotas(pool_counts, 2, range(1), seed, pool_totals, pool),
                [0 * pool_counts],
            )[-1]
            for pool, pool_counts in pools
        ]
        return np.concatenate(first_shard_counts)

    for sampler in (
        lambda seed: sample_hypergeometric(counts, 4, [seed]),
        sample_by_pool,
    ):
        for sample, frequency in Counter(
            tuple(sampler(seed)) for seed in range(num_trials)
        ).items():
            assert sum(sample) == 4
            assert frequency / num_trials == pytest.approx(
                prod(map(comb, counts, sample)) / comb(8, 4), abs=0.025
            )


def test_split_quotas_handles_trillions_of_blocks():
    quotas = np.array([7 * 10**12, 3 * 10**12])

    ((_, _, counts),) = split_quotas(quotas, 10**6, range(123_456, 123_457), seed=1)

    assert counts.sum() == 10**7 and counts[0] == pytest.approx(7 * 10**6, rel=1e-3)


def test_fills_remaining_budget_from_any_position_in_sampling_order(spark):
    rows = [(n, "word " * (2 if n % 200 == 0 else 1000), None) for n in range(1600)]

    sampled_df = (
        SourceMixer(budget=3012 / 1_592_016)
        .mix(documents(spark, rows, SCHEMA), {None: 1})
        .draws
    )

    assert Counter(row.size for row in sampled_df.collect()) == {1000: 3, 2: 6}


def test_sources_reach_their_targets_in_mixed_shards(spark):
    rows = [
        (
            n,
            generate_prose(n, 20 + n % 40),
            ("web", "web", "web", "books", None, "unwanted")[n % 6],
        )
        for n in range(900)
    ]
    docs_df = documents(spark, rows, SCHEMA)
    weights = {"web": 1, "books": 5, None: 1}
    mixer = SourceMixer(budget=0.8, max_epochs=2, block_words=100, min_shards=4)

    mixture = mixer.mix(docs_df, weights)

    mixed_df = mixture.documents()
    words_by_source = Counter()
    mixed_rows = mixed_df.collect()
    for row in mixed_rows:
        words_by_source[row.source] += len(split_words(row.text))
    for source, target in mixture.sizes.select("source", "target").distinct().collect():
        assert words_by_source[source] == pytest.approx(target, abs=10)
    doc_counts = Counter((row.source, row.doc_id) for row in mixed_rows)
    assert {(source, count) for (source, _), count in doc_counts.items()} == {
        ("web", 1),
        ("books", 2),
        (None, 1),
        (None, 2),
    }
    assert mixed_df.columns == docs_df.columns
    assert mixture.draws.select("shard", "source").distinct().count() == 4 * 3
    assert (
        sum(
            prev_row.source != next_row.source
            for prev_row, next_row in zip(mixed_rows, mixed_rows[1:])
        )
        > len(mixed_rows) / 2
    )
    assert to_sorted_rows(
        mixer.mix(docs_df.repartition(7), weights).draws
    ) == to_sorted_rows(mixture.draws)


def test_edge_case_rows_are_sampled_intact_across_source_pools(spark):
    rows = [(doc_id, text, f"s{doc_id}") for doc_id, text in make_edge_case_rows()]
    docs_df = documents(spark, rows, SCHEMA)

    mixed_df = (
        SourceMixer(budget=2, max_epochs=2, pool_sources=2)
        .mix(docs_df, assign_cyclic_weights(docs_df, [1]))
        .documents()
    )

    assert to_sorted_rows(
        mixed_df.select("doc_id", "text", "source")
    ) == to_sorted_rows([row for row in rows if split_words(row[1])] * 2)


def test_sources_sort_by_code_point_with_null_last(spark):
    names = ["", "Z", "src10", "src2", "\uff5e", "🙂", None]

    weights_df = assign_cyclic_weights(
        documents(spark, [(1, "a", name) for name in names[::-1] * 2], SCHEMA),
        (9, 8, 7, 6, 5),
    )

    assert dict(weights_df.collect()) == dict(
        zip(names, (9, 8, 7, 6, 5, 9, 8), strict=True)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_table_or_null_text(spark, rows):
    assert (
        queries.build_weighted_mixture(documents(spark, rows, SCHEMA))
        .documents()
        .collect()
        == []
    )


def reference_targets(sizes):
    """Allocate 150% of the corpus size by cyclic weights 5, 2, 1, capping sources at two epochs one at a time."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets, remaining_budget = {}, Fraction(3, 2) * sizes.total()
    while over_cap := [
        name
        for name in weights
        if remaining_budget * weights[name] / sum(weights.values()) > 2 * sizes[name]
    ]:
        targets[over_cap[0]] = 2 * sizes[over_cap[0]]
        remaining_budget -= targets[over_cap[0]]
        del weights[over_cap[0]]
    return targets | {
        name: float(remaining_budget * weight / sum(weights.values()))
        for name, weight in weights.items()
    }


def test_query_on_generated_documents(spark, dirty_tables):
    rows = read_table_rows(dirty_tables, "documents", "doc_id", "text", "source")

    result = queries.source_mixing(spark, dirty_tables).collect()

    expected_sizes = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    ]
    assert to_sorted_rows(
        (row.doc_id, row.size, row.source) for row in result
    ) == to_sorted_rows(expected_sizes)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in result)
    targets = {row.source: row.target for row in result}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in result))
    assert targets == pytest.approx(
        reference_targets(Counter({row.source: row.source_size for row in result}))
    )
    for source, target in targets.items():
        source_rows = [row for row in result if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.02)

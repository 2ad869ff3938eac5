"""Tests for routing across many blocks, and for deduplication with heavily duplicated rows and nested columns."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from payladder.llm import routing, workers
from payladder.llm.blocks import BlockedCorpus
from payladder.llm.paragraph_dedup import ParagraphDedup
from payladder.llm.routing import BlockRouter, get_addresses, opened
from payladder.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.test_paragraph_dedup import reference_paragraph_dedup
from tests.llm.test_suffix_dedup import reference_suffix_dedup
from tests.llm.texts import (
    to_sorted_rows,
    documents,
    replace_words,
    generate_prose,
    split_words,
)

PASSAGE = generate_prose(1, 60)
ROWS = [
    *(
        (
            n,
            f"{generate_prose(n, 40)} {PASSAGE * (n % 3 == 0)}\n{replace_words(generate_prose(2, 60), n % 4)}",
        )
        for n in range(10, 50)
    ),
    *[(5, PASSAGE)] * 200,
    *[(None, f"{PASSAGE} {generate_prose(3, 30)}")] * 200,
]


@pytest.fixture
def nested(spark, monkeypatch):
    """Return ``ROWS`` with array and map columns, forcing multi-hop routing and more blocks than partitions."""
    monkeypatch.setattr(routing, "FAN_OUT", 3)
    monkeypatch.setattr(workers, "MAX_PARTITIONS", 2)
    docs_df = documents(
        spark,
        [(*row, index) for index, row in enumerate(ROWS)],
        "doc_id bigint, text string, place int",
    )
    return docs_df.selectExpr(
        "*", "split('a,b', ',') AS tags", "map('k', struct(1 AS one)) AS extras"
    )


@pytest.mark.parametrize("blocks", [104, 12_000, 12_000_000])
def test_fan_out_is_bounded_for_any_block_count(blocks):
    receivers = np.random.default_rng(1).integers(0, blocks, 500_000, np.int32)

    assert (
        len(BlockRouter.between(blocks).post(77, np.sort(receivers), keys=receivers))
        <= routing.FAN_OUT
    )


def test_multi_hop_routing_delivers_all_elements_and_balances_load(monkeypatch):
    monkeypatch.setattr(routing, "FAN_OUT", 4)
    router = BlockRouter.between(50)
    receivers_by_sender = np.random.default_rng(2).integers(0, 50, (50, 400), np.int32)

    batches = [
        router.post(sender, receivers, value=1000 * sender + receivers)
        for sender, receivers in enumerate(receivers_by_sender)
    ]
    for hop in range(2, router.hops + 1):
        messages = pa.concat_tables(batches)
        batches = [
            router.relay(hop, messages.filter(pc.field("block") == block_id))
            for block_id in messages["block"].unique()
        ]
        assert all(
            len(batch) <= 4 and len(opened(batch, "value")) < 800 for batch in batches
        )

    messages = pa.concat_tables(batches)
    actual_receivers = (
        messages["block"].to_numpy().repeat(pc.list_value_length(messages["value"]))
    )
    assert router.hops == 3
    assert (
        opened(messages, "value")
        == 1000 * get_addresses(messages, "senders") + actual_receivers
    ).all()
    assert Counter(actual_receivers) == Counter(receivers_by_sender.ravel())


def test_blocked_corpus_deduplicates_identical_rows(nested):
    assert BlockedCorpus.of(nested, block_bytes=5000).rows.count() == len(set(ROWS))


def test_substring_dedup_matches_reference_with_multi_hop_routing_and_duplicates(
    nested,
):
    result = remove_duplicate_substrings(
        nested, lane_bytes=10**6, block_bytes=5000
    ).collect()

    actual = [
        (row.doc_id, row.n_bytes, bytes(row.kept), list(map(tuple, row.removed)))
        for row in result
    ]
    assert to_sorted_rows(actual) == to_sorted_rows(reference_suffix_dedup(ROWS, 50))
    assert to_sorted_rows(
        (row.place, row.tags, row.extras) for row in result
    ) == to_sorted_rows(nested.select("place", "tags", "extras"))


def test_paragraph_dedup_matches_reference_with_multi_hop_routing_and_duplicates(
    nested,
):
    cleaned_df = ParagraphDedup(block_bytes=5000).clean(nested)

    result = cleaned_df.collect()
    assert to_sorted_rows(
        (row.doc_id, split_words(row.text)) for row in result
    ) == to_sorted_rows(reference_paragraph_dedup(ROWS))
    assert to_sorted_rows(row[2:] for row in result) == to_sorted_rows(
        nested.drop("doc_id", "text")
    )

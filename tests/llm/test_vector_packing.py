"""Test vector packing against a reference loop and with round-trip checks. All texts built here are synthetic."""

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from payladder.llm import queries
from payladder.llm.vector_packing import VectorPacker
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)

LIMITS = (32, 4, 16)
TURN_COLUMNS = ("conv_id", "turn", "role", "text")
demand_strategy = st.tuples(st.integers(1, 32), st.integers(0, 16)).map(
    lambda pair: (pair[0], 1, min(pair))
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def validate_and_group_sequences(pieces, packer):
    """Group pieces by sequence, asserting that each sequence is contiguous and within the packer's limits."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.length > 0 and piece.offset == sum(
            other.length for other in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        assert (
            sum(piece.length for piece in sequence) <= packer.max_tokens
            and len(sequence) <= packer.max_segments
        )
        assert sum(piece.loss_tokens for piece in sequence) <= packer.max_loss_tokens
    return list(sequences.values())


def assert_round_trip(pieces, examples):
    """Assert that each token of each (doc_id, prompt, response) is in exactly one piece, with the correct loss mask."""
    actual = Counter()
    for piece in pieces:
        assert (
            piece.ids_crc32 == crc32(piece.ids) and len(piece.ids) == 4 * piece.length
        )
        for position, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist()):
            is_loss_token = position >= piece.length - piece.loss_tokens
            actual[
                piece.doc_id,
                piece.doc_tokens,
                piece.start + position,
                token,
                is_loss_token,
            ] += 1
    assert actual == Counter(
        (doc_id, len(prompt) + len(response), position, token, position >= len(prompt))
        for doc_id, prompt, response in examples
        for position, token in enumerate(prompt + response)
    )


@settings(deadline=None)
@given(st.lists(demand_strategy, min_size=1, max_size=30))
def test_picks_max_dot_product_and_closes_sequence_only_when_nothing_fits(items):
    lengths, _, loss_tokens = np.array(items).T
    weights = [
        sum(column) / len(items) / limit for column, limit in zip(zip(*items), LIMITS)
    ]
    pending, capacity, current_sequence = dict(enumerate(items)), LIMITS, 0

    def score_candidates():
        candidates = {
            key: item
            for key, item in pending.items()
            if all(demand <= free for demand, free in zip(item, capacity))
        }
        score_terms = {
            key: zip(weights, item, capacity, LIMITS)
            for key, item in candidates.items()
        }
        return {
            key: sum(
                w * demand / limit * free / limit for w, demand, free, limit in terms
            )
            for key, terms in score_terms.items()
        }

    for piece, start, size, sequence, offset in (
        VectorPacker(*LIMITS).place(lengths, loss_tokens).T.tolist()
    ):
        if sequence != current_sequence:
            assert sequence == current_sequence + 1 and not score_candidates()
            capacity, current_sequence = LIMITS, sequence
        assert (start, size, offset) == (0, items[piece][0], LIMITS[0] - capacity[0])
        assert score_candidates()[piece] == pytest.approx(
            max(score_candidates().values())
        )
        capacity = [free - demand for free, demand in zip(capacity, pending.pop(piece))]
    assert not pending


def test_pairs_complementary_examples():
    long_responses = [(16, 12)] * 3
    short_responses = [(16, 4)] * 3

    piece, _, _, sequence, _ = VectorPacker(*LIMITS).place(
        *np.array(short_responses + long_responses).T
    )

    assert piece.tolist() == [3, 0, 4, 1, 5, 2] and sequence.tolist() == [
        0,
        0,
        1,
        1,
        2,
        2,
    ]


def test_splits_examples_to_fill_gaps_only_when_max_gap_is_set():
    lengths = np.full(20, 17)

    unsplit, split = (
        VectorPacker(32, 4, 32, max_gap).place(lengths, lengths)
        for max_gap in (None, 2)
    )

    assert unsplit[3].max() + 1 == 20 and split[3].max() + 1 == 11
    assert np.bincount(split[0], split[2]).tolist() == lengths.tolist()


def test_packs_instruction_data_efficiently_within_all_limits(spark, tables, encode):
    turns = {
        (key, turn): (role, text)
        for key, turn, role, text in read_table_rows(
            tables, "conversations", *TURN_COLUMNS
        )
    }
    answers = [
        (key, turn, text)
        for (key, turn), (role, text) in turns.items()
        if role == "assistant"
    ]
    rows = [
        (n, turns.get((key, turn - 1), (None, None))[1], text)
        for n, (key, turn, text) in enumerate(answers)
    ]
    packer = VectorPacker(
        max_tokens=2048, max_segments=8, max_loss_tokens=1536, pool_size=256
    )
    examples = documents(spark, rows, "doc_id bigint, question string, text string")

    pieces = packer.pack(
        examples, queries.get_tokenizer_path(), end_id=7, prompt="question"
    ).collect()

    assert_round_trip(
        pieces,
        [(key, encode(question), [*encode(text), 7]) for key, question, text in rows],
    )
    n_tokens = sum(piece.length for piece in pieces)
    n_loss_tokens = sum(piece.loss_tokens for piece in pieces)
    assert len(validate_and_group_sequences(pieces, packer)) <= 1.1 * max(
        n_tokens / 2048, len(pieces) / 8, n_loss_tokens / 1536
    )


@pytest.mark.parametrize("max_gap", [None, 0])
def test_edge_case_rows_round_trip(spark, encode, max_gap):
    prompts = [None, "", generate_prose(1, 5), generate_prose(2, 400)]
    rows = [
        (key, prompts[i % 4], text)
        for i, (key, text) in enumerate([*make_edge_case_rows(), *[(5, None)] * 40])
    ]
    packer = VectorPacker(256, 5, 200, max_gap, pool_size=16)
    examples = documents(spark, rows, "doc_id bigint, prompt string, text string")

    pieces = packer.pack(
        examples, queries.get_tokenizer_path(), end_id=1, prompt="prompt"
    ).collect()

    assert_round_trip(
        pieces,
        [(key, encode(prompt), [*encode(text), 1]) for key, prompt, text in rows],
    )
    assert validate_and_group_sequences(pieces, packer)


def test_merges_task_remainders_and_handles_empty_table(spark):
    docs = documents(spark, [(key, "a few words") for key in range(9)])

    assert (
        VectorPacker()
        .pack(docs, queries.get_tokenizer_path(), 1)
        .select("sequence_id")
        .distinct()
        .count()
        == 1
    )
    assert (
        VectorPacker().pack(docs.limit(0), queries.get_tokenizer_path(), 1).collect()
        == []
    )
    with pytest.raises(ValueError, match="must be positive"):
        VectorPacker(max_loss_tokens=0)


def test_packs_generated_documents_with_little_padding(spark, tables, encode):
    token_ids = {
        key: [*encode(text), 1]
        for key, text in read_table_rows(tables, "documents", "doc_id", "text")
    }

    pieces = sorted(queries.vector_packing(spark, tables).collect())

    packed_tokens = Counter()
    for piece in pieces:
        piece_tokens = np.array(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert piece[1:5] == (
            packed_tokens[piece.doc_id],
            len(piece_tokens),
            crc32(piece_tokens),
            len(token_ids[piece.doc_id]),
        )
        packed_tokens[piece.doc_id] += piece.length
    assert packed_tokens == {key: len(tokens) for key, tokens in token_ids.items()}
    assert packed_tokens.total() >= 0.995 * 2048 * len(
        validate_and_group_sequences(pieces, VectorPacker())
    )

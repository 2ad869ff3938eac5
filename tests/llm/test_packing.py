import json
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from payladder.llm import queries, tokens
from payladder.llm.packing import assemble_sequences, pack_documents, plan_sequences
from payladder.llm.tokens import WordLevelCachingEncoder
from tests.llm.texts import (
    to_sorted_rows,
    documents,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)

FRAGMENTS = [
    *" \n\t\r'.,<|>-1aZé漢🙂\x00\x1c\x85\xa0\u2003\u3000",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(queries.get_tokenizer_path()).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def tokenizer(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def encoder(definition) -> WordLevelCachingEncoder:
    return WordLevelCachingEncoder(definition)


def reference_packing(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop()])
        if candidates := [
            length for length in large_lengths if length + bins[-1][0] <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            bins[-1].append(candidates[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [
            bin_lengths for bin_lengths in bins if sum(bin_lengths) + length <= capacity
        ]:
            max(candidates, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def reference_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, crc32(
                np.array(token_ids[start:end], "<u4").tobytes()
            )


def assert_matches_reference_packing(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths.values()) == sorted(
        map(sum, reference_packing([piece.length for piece in pieces], capacity))
    )


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5)
)
def test_word_level_encoding_matches_tokenizer(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    assert encode_texts(encoder, texts) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
    ),
    st.integers(1, 20),
)
def test_split_chunk_size_does_not_affect_token_ids(encoder, texts, chunk_bytes):
    expected = encode_texts(encoder, texts)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "_SPLIT_AT_ONCE", chunk_bytes)
        assert encode_texts(encoder, texts) == expected


def test_unspaced_scripts_are_encoded_in_short_pieces_with_the_same_ids(
    definition, tokenizer, monkeypatch
):
    characters = [
        *map(chr, [*range(0x3000, 0x3100), *range(0x4E00, 0x4F00)]),
        *"'sa1é🙂\xa0\u2003",
    ]
    text = "".join(np.random.default_rng(1).choice(characters, 100_000))
    pieces = []
    original_tokenize = WordLevelCachingEncoder._tokenize
    monkeypatch.setattr(
        WordLevelCachingEncoder,
        "_tokenize",
        lambda self, batch: pieces.extend(batch) or original_tokenize(self, batch),
    )

    assert encode_texts(WordLevelCachingEncoder(definition), [text]) == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]
    assert max(len(piece.as_py()) for piece in pieces) < 200


def test_encoding_matches_prefix_space_tokenizer_when_cache_is_full(
    definition, monkeypatch
):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 100)
    config = json.loads(definition)
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = WordLevelCachingEncoder(json.dumps(config))
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))

    for text in (generate_prose(1, 50), generate_prose(2, 50), generate_prose(1, 50)):
        assert encode_texts(encoder, [text]) == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
        ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_sequences_matches_reference_packing(lengths):
    sequence_lengths = Counter()
    placed_counts = Counter()
    for placement in plan_sequences(Counter(lengths), 30):
        assert placement.first_rank == placed_counts[placement.piece_length]
        for sequence_id in range(
            placement.first_sequence, placement.first_sequence + placement.sequences
        ):
            assert placement.first_offset == sequence_lengths[sequence_id]
            sequence_lengths[sequence_id] += (
                placement.per_sequence * placement.piece_length
            )
            placed_counts[placement.piece_length] += placement.per_sequence

    assert placed_counts == Counter(lengths)
    assert sorted(sequence_lengths.values()) == sorted(
        map(sum, reference_packing(lengths, 30))
    )


def test_plan_size_is_bounded_for_large_corpus():
    counts = np.random.default_rng(4).integers(1, 10**10, 2048).tolist()

    assert len(plan_sequences(dict(enumerate(counts, 1)), 2048)) < 2048 * 11


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rows = [(n, generate_prose(n, n % 30)) for n in range(150)] + [
        (200 + n, " the" * n) for n in (62, 63, 64, 127, 128)
    ]
    rows += make_edge_case_rows()

    packed_df = pack_documents(
        documents(spark, rows), queries.get_tokenizer_path(), capacity=64
    )

    pieces = packed_df.collect()
    assert to_sorted_rows(
        (*piece[:4], piece.ids_crc32) for piece in pieces
    ) == to_sorted_rows(reference_pieces(tokenizer, rows, 64))
    assert_matches_reference_packing(pieces, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    token_ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        token_ids_by_doc[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    for doc_id, text in rows[:160]:
        assert tokenizer.decode(token_ids_by_doc[doc_id][:-1]) == (text or "")


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_or_null_text(spark, rows):
    pieces = pack_documents(
        documents(spark, rows), queries.get_tokenizer_path()
    ).collect()

    assert [piece.length for piece in pieces] == [1] * len(rows)


def test_query_on_generated_documents(spark, tokenizer, dirty_tables):
    pieces = queries.best_fit_packing(spark, dirty_tables).collect()

    expected = reference_pieces(
        tokenizer, read_table_rows(dirty_tables, "documents", "doc_id", "text"), 2048
    )
    assert to_sorted_rows(piece[:5] for piece in pieces) == to_sorted_rows(expected)
    assert_matches_reference_packing(pieces, 2048)

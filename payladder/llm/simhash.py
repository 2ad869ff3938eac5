"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints (Charikar, STOC 2002)."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from payladder.functions.expressions import named_columns, with_columns
from payladder.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_ORDER,
    TEXT,
    TEXT_HASH,
    join_documents,
    write_checkpoint,
)
from payladder.llm.pigeonhole import CODE_BITS, find_hamming_edges
from payladder.llm.tiles import min_earliest_per_component
from payladder.llm.workers import Batches, map_batches
from payladder.relational.grouping import first_per_group
from payladder.relational.joins import lookup_join

_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``representative`` for each input row.

    The full text, with A-Z lower-cased, is split into overlapping shingles of ``shingle_words`` words. Fingerprints
    within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in the connected
    component. ``representative`` flags the document with that id; ties are broken by the smaller text hash.

    A text with fewer words forms a single shingle. Null and blank texts have fingerprint zero and are matched like
    any other. Null ids are matched but sort last, so ``component_id`` is null only if all ids in the component are.
    Duplicate rows get identical results, other columns are ignored, and empty input produces an empty result.
    """
    texts_df = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        f"{TEXT_HASH} AS text_hash",
        f"CAST({TEXT} AS BINARY) AS text",
    )
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    hashed_df = write_checkpoint(
        map_batches(
            texts_df, fingerprint_fn, "doc_id bigint, text_hash bigint, member bigint"
        )
    )
    hashed_df = with_columns(
        hashed_df, identity=f"struct({DOCUMENT_ORDER} AS seniority, text_hash, doc_id)"
    )

    # Deduplicate by fingerprint, so any number of exact duplicates enters the search as a single row.
    fingerprints_df = write_checkpoint(
        hashed_df.groupBy("member").agg(*named_columns(earliest="min(identity)"))
    )
    components_df = min_earliest_per_component(
        fingerprints_df, find_hamming_edges(fingerprints_df, max_distance)
    )
    return lookup_join(hashed_df, components_df, ["member"], "inner").selectExpr(
        "doc_id",
        "text_hash",
        "member AS fingerprint",
        "earliest.doc_id AS component_id",
        "earliest = identity AS representative",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row of ``docs``, with all its columns, per group from ``find_near_duplicate_groups``."""
    representatives_df = find_near_duplicate_groups(
        docs, shingle_words, max_distance
    ).filter("representative")
    joined_df = join_documents(
        representatives_df.select("doc_id", "text_hash").distinct(), docs
    )
    return first_per_group(
        joined_df, DOCUMENT_KEY, "xxhash64(CAST(document AS STRING))"
    ).select("document.*")


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        fingerprints = [
            _compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield batch.drop_columns("text").append_column(
            "member", pa.array(fingerprints, pa.int64())
        )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_scores = np.zeros(CODE_BITS, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        set_bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, CODE_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_scores += 2 * set_bit_counts.astype(np.int64) - len(hash_batch)
    return int.from_bytes(np.packbits(bit_scores > 0), "little", signed=True)

"""Exact and near-duplicate paragraph removal across documents, using MinHash LSH.

Paragraphs that match in a band of their MinHash signatures are verified by the exact Jaccard similarity of their
word shingles. Verified pairs form connected components, and each component is kept only in its earliest document.

Paragraph matching misses a passage copied into the middle of a different paragraph. Texts are therefore also split
into overlapping passages, one starting at every word, whose MinHash values are sliding minima over the same shingles.
Candidate passages must match exactly (edit distance zero), since any tolerance would also remove surrounding words.
Identical passages match in every band, so a single band finds them all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payladder.functions.expressions import (
    named_columns,
    with_columns,
    with_columns_no_pushdown,
)
from payladder.llm import arrays
from payladder.llm.blocks import (
    BLOCK_BYTES,
    KEY_OCCURRENCES_SCHEMA,
    SPANS_SCHEMA,
    Block,
    BlockedCorpus,
    Runs,
    SharedKeys,
)
from payladder.llm.corpus import WORD_PATTERN, write_checkpoint, compute_task_count
from payladder.llm.prefix_filter import split_skewed_buckets
from payladder.llm.tiles import (
    EDGES_SCHEMA,
    min_earliest_per_component,
    compute_spanning_forest,
    build_comparison_tiles,
)
from payladder.llm.workers import map_tasks
from payladder.relational.grouping import union_by_name
from payladder.relational.joins import lookup_join

_SHINGLES_PER_BATCH = 4096
_CONTENT_ID = "unhex(sha1(content))"
_CANDIDATES_SCHEMA = f"{SPANS_SCHEMA}, seniority bigint, content binary, bands array<bigint>, first_word bigint, passages bigint"


@dataclass(frozen=True)
class ParagraphDedup:
    """Deduplicate paragraphs and verbatim passages across documents.

    A paragraph is a line of at least ``min_words`` words; shorter lines often repeat legitimately and are kept.

    LSH bands are tuned so that paragraphs of exactly the given ``similarity`` collide with probability ``recall``,
    using at most ``max_hashes`` hash functions. Verbatim runs of at least ``passage_words`` words are removed.
    ``chunk_size`` limits how many paragraphs are compared at once, and ``block_bytes`` limits the text per task.
    Neither affects the result.

    Words and shingles are compared by 64-bit hashes, and texts are never truncated. Null ids sort last.
    Duplicates within a document or among rows with the same id, including duplicate rows, are not removed.
    Null and empty texts produce empty text. Empty input produces an empty result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    min_words: int = 20
    passage_words: int = 50
    recall: float = 0.999
    max_hashes: int = 64
    chunk_size: int = 256
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= min(self.min_words, self.passage_words):
            raise ValueError(
                "A paragraph and a passage must each hold at least one shingle"
            )

    def removals(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the remaining ``text``, the original ``n_bytes`` and the ``removed`` spans per input row.

        ``paragraph_bytes`` counts the bytes removed as duplicate paragraphs. The other removed bytes were verbatim
        runs within other paragraphs.
        """
        deduped = self._cut(docs.select("doc_id", "text"))
        return deduped.selectExpr(
            "document.doc_id",
            "STRING(kept) AS text",
            "n_bytes",
            "removed",
            "paragraph_bytes",
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Return ``docs`` with all columns and deduplicated ``text``, dropping documents that lose every word."""
        retained = self._cut(docs).filter(
            f"size(removed) = 0 OR CAST(kept AS STRING) RLIKE {WORD_PATTERN}"
        )
        cleaned = retained.select(
            F.col("document")
            .withField("text", F.col("kept").cast("string"))
            .alias("document")
        )
        return cleaned.select(
            *(cleaned["document"][name].alias(name) for name in docs.columns)
        )

    def _cut(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate paragraphs and passages, finding both in the same passes as tokenization costs the most."""
        corpus = BlockedCorpus.of(docs, self.block_bytes)
        collisions = corpus.shared(
            corpus.apply(self._mention_bands, KEY_OCCURRENCES_SCHEMA)
        )
        candidates = write_checkpoint(
            with_columns(
                corpus.apply_with(collisions, self._suspects, _CANDIDATES_SCHEMA),
                digest=_CONTENT_ID,
            )
        )

        duplicate_paragraphs = self._repeated_paragraphs(
            candidates.filter("first_word IS NULL")
        )
        passage_candidates = candidates.filter("first_word IS NOT NULL").select(
            "block", "first_word", "passages"
        )
        shared_passages = corpus.shared(
            corpus.apply_with(
                passage_candidates, self._mention_passages, KEY_OCCURRENCES_SCHEMA
            )
        )
        return corpus.cut(
            union_by_name([duplicate_paragraphs, shared_passages]),
            self._removed_runs,
            paragraph_bytes=_count_paragraph_bytes,
        )

    def _repeated_paragraphs(self, paragraphs: DataFrame) -> DataFrame:
        # Group identical paragraphs so they are compared only once, using the position of one copy as their id.
        min_aggs = named_columns(
            member="min(shiftleft(CAST(block AS BIGINT), 32) + start)",
            earliest="min(seniority)",
        )
        distinct_paragraphs = write_checkpoint(
            paragraphs.groupBy("digest", "content", "bands").agg(
                *min_aggs, *named_columns(copies="count(*)")
            )
        )
        component_earliest = min_earliest_per_component(
            distinct_paragraphs, self._verified_links(distinct_paragraphs)
        )
        component_earliest = component_earliest.join(
            distinct_paragraphs.select("member", "digest"), "member"
        )
        duplicates = lookup_join(
            paragraphs, component_earliest, ["digest"], "inner"
        ).filter("earliest < seniority")
        return write_checkpoint(duplicates.select("block", "start", "end"))

    def _verified_links(self, distinct_paragraphs: DataFrame) -> DataFrame:
        entries = distinct_paragraphs.selectExpr(
            "member", "true AS probing", "true AS indexed", "explode(bands) AS bucket"
        )
        skewed_buckets = write_checkpoint(
            entries.groupBy("bucket")
            .count()
            .filter(f"count > {self.chunk_size:d}")
            .select("bucket")
        )
        if skewed_buckets.isEmpty():
            return self._compare(entries, distinct_paragraphs)
        edges, unresolved = self._thin_out(
            write_checkpoint(lookup_join(entries, skewed_buckets, ["bucket"], "semi")),
            distinct_paragraphs,
        )
        return edges.union(
            self._compare(
                lookup_join(entries, skewed_buckets, ["bucket"], "anti").unionByName(
                    unresolved
                ),
                distinct_paragraphs,
            )
        )

    def _thin_out(
        self, skewed_entries: DataFrame, distinct_paragraphs: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Resolve most skewed buckets in linear time. Return the edges found and the entries left to compare.

        No match is lost. A member is pruned only if it shares too few shingles with the others to reach the
        similarity threshold, which handles skew from boilerplate. Members similar to their bucket's hub (its most
        duplicated member) are connected through it and need not probe, which handles skew from near-duplicates.
        Buckets that are still skewed, such as those of templated text, are split by their rarest shingles.
        """
        members = distinct_paragraphs.join(
            skewed_entries.select("member").distinct(), "member"
        )
        corpus = BlockedCorpus.of(
            members.selectExpr("member AS doc_id", "copies", "content AS text"),
            self.block_bytes,
        )
        shared_shingles = corpus.shared(
            corpus.apply(self._mention_shingles, KEY_OCCURRENCES_SCHEMA)
        )
        schema = "member bigint, copies bigint, size bigint, common array<bigint>"
        profiles = write_checkpoint(
            corpus.apply_with(shared_shingles, self._profiles, schema)
        )

        skewed_entries = skewed_entries.join(
            profiles.selectExpr("member", "copies", "size", "size(common) AS shared"),
            "member",
        )
        bucket_stats = skewed_entries.groupBy("bucket").agg(
            *named_columns(
                hub="max((copies, -size, member)).member", smallest="min(size)"
            )
        )
        jaccard_upper_bound = "shared / (size + greatest(smallest - shared, 0))"
        candidates = write_checkpoint(
            lookup_join(skewed_entries, bucket_stats, ["bucket"], "inner").filter(
                f"{jaccard_upper_bound} >= {self.similarity!r}D"
            )
        )

        hubs = profiles.selectExpr(
            "member AS hub", "size AS hub_size", "common AS hub_common"
        )
        pairs = lookup_join(
            candidates.select("member", "hub").distinct().join(profiles, "member"),
            hubs,
            ["hub"],
            "inner",
        )
        pairs = with_columns_no_pushdown(
            pairs, overlap="size(array_intersect(common, hub_common))"
        )
        is_similar = f"member = hub OR overlap / (size + hub_size - overlap) >= {self.similarity!r}D"
        hub_matches = write_checkpoint(
            pairs.filter(is_similar).selectExpr("member", "hub", "false AS probing")
        )
        unresolved = (
            candidates.drop("probing")
            .join(hub_matches, ["member", "hub"], "left")
            .fillna({"probing": True})
        )
        # Subtract an epsilon so that rounding cannot make this filter stricter than verification.
        overlap_ratio = self.similarity / (1 + self.similarity) - 1e-9
        min_overlap = f"{overlap_ratio!r}D * (size + greatest(smallest, {self.similarity!r}D * size))"
        shingle_sets = profiles.selectExpr("member", "common AS elements")
        entries = split_skewed_buckets(
            with_columns(unresolved, needed=min_overlap), shingle_sets, self.chunk_size
        )
        return hub_matches.selectExpr("member AS a", "hub AS b"), with_columns(
            entries.drop("needed"), indexed="true"
        )

    def _compare(self, entries: DataFrame, distinct_paragraphs: DataFrame) -> DataFrame:
        # Similar paragraphs collide in most bands, so deduplicate the groups to compare each only once.
        groups = build_comparison_tiles(entries, self.chunk_size).selectExpr(
            "sort_array(array_union(probing, indexed)) AS members"
        )
        group_members = write_checkpoint(
            groups.distinct().selectExpr(
                "xxhash64(members) AS meeting", "explode(members) AS member"
            )
        )
        group_members = lookup_join(
            group_members,
            distinct_paragraphs.select("member", "content"),
            ["member"],
            "inner",
        )
        total_bytes = group_members.selectExpr("sum(octet_length(content))").first()[0]
        num_tasks = compute_task_count(
            group_members.sparkSession, total_bytes, self.block_bytes
        )
        group_members = with_columns(
            group_members, task=f"CAST(pmod(meeting, {num_tasks}) AS INT)"
        )
        return map_tasks([group_members], "task", num_tasks, self._verify, EDGES_SCHEMA)

    @property
    def _banding(self) -> tuple[int, int]:
        return tune_bands(self.similarity, self.recall, self.max_hashes)

    def _permuted(self, shingles: np.ndarray, band: int) -> Iterator[np.ndarray]:
        """Yield the 32-bit ``shingles`` permuted by each hash function of one band."""
        _, rows_per_band = self._banding
        multipliers = (
            arrays.mix(
                np.arange(
                    band * rows_per_band, (band + 1) * rows_per_band, dtype=np.uint64
                )
                + 1
            ).astype(np.uint32)
            | 1
        )
        return (shingles * multiplier for multiplier in multipliers)

    def _paragraph_keys(
        self, words: _TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the paragraphs' start and end word indices, and their band keys indexed by [paragraph, band]."""
        is_paragraph = np.diff(words.lines) >= self.min_words
        starts = words.lines[:-1][is_paragraph]
        ends = words.lines[1:][is_paragraph]
        shingles = np.append(
            arrays.hash_ngrams(words.hashes, self.shingle_words).astype(np.uint32),
            np.uint32(0),
        )
        bounds = np.column_stack([starts, ends - self.shingle_words + 1]).ravel()
        keys = [
            _band_key(
                band,
                (
                    np.minimum.reduceat(values, bounds)[::2]
                    for values in self._permuted(shingles, band)
                ),
            )
            for band in range(self._banding[0])
        ]
        return starts, ends, np.column_stack(keys)

    def _passage_keys(
        self, words: _TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return runs of passages with the same band key, as ranges of their first word indices, and each run's key.

        Passages use the band after the last paragraph band, so that none collides with its enclosing paragraph.
        """
        band = self._banding[0]
        window_size = self.passage_words - self.shingle_words + 1
        shingles = arrays.hash_ngrams(words.hashes, self.shingle_words).astype(
            np.uint32
        )
        minhashes = [
            arrays.sliding_min(values, window_size)
            for values in self._permuted(shingles, band)
        ]
        starts, ends = arrays.find_window_runs(
            arrays.run_offsets(*minhashes), words.texts, self.passage_words
        )
        return starts, ends, _band_key(band, (minhash[starts] for minhash in minhashes))

    def _mention_bands(self, block: Block) -> pa.Table:
        words = _TokenizedTexts(block.data, block.offsets)
        (_, _, paragraph_keys), (passage_starts, _, passage_keys) = (
            self._paragraph_keys(words),
            self._passage_keys(words),
        )
        paragraph_indices = np.arange(len(paragraph_keys)).repeat(
            paragraph_keys.shape[1]
        )
        doc_indices = arrays.find_segment_indices(words.texts, passage_starts)
        return block.mention(
            np.append(paragraph_keys, passage_keys),
            np.append(paragraph_indices, doc_indices),
        )

    def _suspects(self, block: Block, key_matches: pa.Table) -> pa.Table:
        """Return the duplicate candidates in one table: paragraphs and passage runs that have a shared band key."""
        words = _TokenizedTexts(block.data, block.offsets)
        shared_keys = SharedKeys(key_matches)
        candidate_tables = [
            self._colliding_paragraphs(block, words, shared_keys),
            self._colliding_passages(block, words, shared_keys),
        ]
        return pa.concat_tables(
            candidate_tables, promote_options="default"
        ).combine_chunks()

    def _colliding_paragraphs(
        self, block: Block, words: _TokenizedTexts, shared_keys: SharedKeys
    ) -> pa.Table:
        starts, ends, keys = self._paragraph_keys(words)
        match_indices, _ = shared_keys.find(keys.ravel())
        match_offsets = arrays.run_offsets(match_indices // keys.shape[1])
        paragraph_indices = match_indices[match_offsets[:-1]] // keys.shape[1]
        starts = starts[paragraph_indices]
        ends = ends[paragraph_indices]
        return block.table(
            **words.byte_spans(starts, ends),
            seniority=block.seniority[arrays.find_segment_indices(words.texts, starts)],
            content=arrays.extract_spans(
                block.data, words.starts[starts], words.ends[ends - 1]
            ),
            bands=arrays.list_array(
                keys.ravel()[match_indices].view(np.int64), match_offsets
            ),
        )

    def _shingles(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes of concatenated paragraphs, and the shingle count of each paragraph."""
        words = _TokenizedTexts(data, offsets)
        counts = np.diff(words.texts) - self.shingle_words + 1
        return (
            arrays.hash_ngrams(words.hashes, self.shingle_words)[
                arrays.ranges(words.texts[:-1], counts)
            ],
            counts,
        )

    def _mention_shingles(self, block: Block) -> pa.Table:
        shingles, counts = self._shingles(block.data, block.offsets)
        return block.mention(shingles, np.arange(len(counts)).repeat(counts))

    def _profiles(self, block: Block, key_matches: pa.Table) -> pa.Table:
        """Return each paragraph's distinct shingle count and the shingles it shares with other paragraphs."""
        shingles, counts = self._shingles(block.data, block.offsets)
        row_indices = np.arange(len(counts)).repeat(counts)
        shingles = shingles[np.lexsort((shingles, row_indices))]
        distinct_indices = arrays.run_offsets(row_indices, shingles)[:-1]
        shared_indices = distinct_indices[
            SharedKeys(key_matches).find(shingles[distinct_indices])[0]
        ]
        member, copies = block.rows["document"].flatten()
        shared_shingles = arrays.list_array(
            shingles[shared_indices].view(np.int64),
            shared_indices.searchsorted(arrays.sizes_to_offsets(counts)),
        )
        return pa.table(
            {
                "member": member,
                "copies": copies,
                "size": np.bincount(row_indices[distinct_indices]),
                "common": shared_shingles,
            }
        )

    def _verify(self, group_members: pa.Table) -> pa.Table:
        group_members = group_members.sort_by("meeting")
        members, (shingles, counts) = group_members[
            "member"
        ].to_numpy(), self._shingles(*arrays.byte_view(group_members["content"]))
        offsets = arrays.sizes_to_offsets(counts)
        edges = []
        for start, end in pairwise(
            arrays.run_offsets(group_members["meeting"].to_numpy())
        ):
            is_similar = (
                _pairwise_jaccard(
                    shingles[offsets[start] : offsets[end]], counts[start:end]
                )
                >= self.similarity
            )
            left, right = is_similar.nonzero()
            if len(left) > end - start:
                edges.append(
                    compute_spanning_forest(
                        members[start + left], members[start + right]
                    )
                )
        return pa.Table.from_batches(
            edges, pa.schema({"a": pa.int64(), "b": pa.int64()})
        ).combine_chunks()

    def _colliding_passages(
        self, block: Block, words: _TokenizedTexts, shared_keys: SharedKeys
    ) -> pa.Table:
        """Return runs of consecutive ``passages`` that have a shared band key. Only these can be duplicates."""
        starts, ends, keys = self._passage_keys(words)
        match_indices, _ = shared_keys.find(keys)
        starts, passage_offsets = starts[match_indices], arrays.sizes_to_offsets(
            (ends - starts)[match_indices]
        )
        run_bounds = arrays.run_offsets(starts - passage_offsets[:-1])
        return block.table(
            first_word=starts[run_bounds[:-1]],
            passages=np.diff(passage_offsets[run_bounds]),
        )

    def _mention_passages(self, block: Block, candidates: pa.Table) -> pa.Table:
        words = _TokenizedTexts(block.data, block.offsets)
        positions = arrays.ranges(
            candidates["first_word"].to_numpy(), candidates["passages"].to_numpy()
        )
        doc_indices = arrays.find_segment_indices(words.texts, positions)
        passage_hashes = arrays.hash_ngrams(words.hashes, self.passage_words)[positions]
        return block.mention(passage_hashes, doc_indices, block.seniority[doc_indices])

    def _removed_runs(self, block: Block, notes: pa.Table) -> Runs:
        """Return the byte ranges to remove, given the duplicate paragraph spans and shared passage keys in ``notes``."""
        words = _TokenizedTexts(block.data, block.offsets)
        passage_spans = self._later_passages(
            block, words, SharedKeys(notes.filter(notes["keys"].is_valid()))
        )
        paragraph_spans = notes.select(passage_spans.column_names).drop_null()
        spans = pa.concat_tables(
            [paragraph_spans, passage_spans], promote_options="default"
        )
        return _preserve_line_breaks(block, words, *block.runs(spans))

    def _later_passages(
        self, block: Block, words: _TokenizedTexts, shared_keys: SharedKeys
    ) -> pa.Table:
        """Return the spans of all runs of ``passage_words`` words that also occur in an earlier document."""
        positions, earliest_ranks = shared_keys.find(
            arrays.hash_ngrams(words.hashes, self.passage_words)
        )
        doc_indices = arrays.find_segment_indices(words.texts, positions)
        within_doc = positions + self.passage_words <= words.texts[doc_indices + 1]
        positions = positions[
            within_doc & (earliest_ranks < block.seniority[doc_indices])
        ]
        run_bounds = arrays.run_offsets(
            positions - np.arange(len(positions)),
            arrays.find_segment_indices(words.texts, positions),
        )
        return block.table(
            **words.byte_spans(
                positions[run_bounds[:-1]],
                positions[run_bounds[1:] - 1] + self.passage_words,
            )
        )


def tune_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return (bands, rows per band) for the longest, most selective bands that reach ``recall`` at ``similarity``."""
    for rows in range(max_hashes, 0, -1):
        if (1 - similarity**rows) ** (max_hashes // rows) <= 1 - recall:
            return (
                1
                if similarity == 1
                else ceil(log(1 - recall) / log(1 - similarity**rows))
            ), rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}"
    )


class _TokenizedTexts:
    """Word boundaries and hashes of concatenated texts. ``texts`` and ``lines`` are offsets measured in words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.starts, self.ends = arrays.token_bounds(
            ~arrays.is_whitespace(data), offsets
        )
        self.hashes = arrays.hash_spans(data, self.starts, self.ends)
        self.texts = self.starts.searchsorted(offsets)
        self.lines = arrays.sorted_unique(
            self.texts, self.starts.searchsorted(np.flatnonzero(data == ord("\n")))
        )
        self._offsets = offsets

    def byte_spans(self, starts: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
        """Convert word ranges to byte spans, including trailing whitespace so that adjacent spans are contiguous."""
        next_word_starts = np.append(self.starts, self._offsets[-1])[ends]
        text_ends = self._offsets[arrays.find_segment_indices(self.texts, starts) + 1]
        return {
            "start": self.starts[starts],
            "end": np.minimum(next_word_starts, text_ends),
        }


def _band_key(band: int, minhashes: Iterable[np.ndarray]) -> np.ndarray:
    key = np.array([band], np.uint64) * arrays.HASH_MULTIPLIER
    for minhash in minhashes:
        key = arrays.mix(key + minhash)
    return key


def _count_paragraph_bytes(block: Block, notes: pa.Table) -> np.ndarray:
    starts, ends = block.runs(notes.select(["start", "end"]).drop_null())
    return np.diff(
        arrays.sizes_to_offsets(ends - starts)[starts.searchsorted(block.offsets)]
    )


def _preserve_line_breaks(
    block: Block, words: _TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> Runs:
    """Adjust spans that start mid-line to cover their leading whitespace instead of their trailing whitespace."""
    word_ends = np.append(0, words.ends)
    prev_word_ends, last_word_ends = (
        word_ends[arrays.find_segment_indices(word_ends, positions)]
        for positions in (starts, ends)
    )
    line_bounds = arrays.sorted_unique(
        block.offsets, np.flatnonzero(block.data == ord("\n"))
    )
    starts_mid_line = (
        line_bounds[arrays.find_segment_indices(line_bounds, starts)] < prev_word_ends
    )
    return np.where(starts_mid_line, prev_word_ends, starts), np.where(
        starts_mid_line, last_word_ends, ends
    )


def _pairwise_jaccard(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the Jaccard similarity matrix of the sets concatenated in ``shingles``, which may contain duplicates."""
    distinct_shingles, column_indices = np.unique(shingles, return_inverse=True)
    row_indices = np.arange(len(counts)).repeat(counts)
    intersections = np.zeros((len(counts), len(counts)))
    for batch_start in range(0, len(distinct_shingles), _SHINGLES_PER_BATCH):
        membership = np.zeros(
            (
                len(counts),
                min(_SHINGLES_PER_BATCH, len(distinct_shingles) - batch_start),
            ),
            np.float32,
        )
        in_batch = (column_indices >= batch_start) & (
            column_indices < batch_start + _SHINGLES_PER_BATCH
        )
        membership[row_indices[in_batch], column_indices[in_batch] - batch_start] = 1
        intersections += membership @ membership.T
    return intersections / (
        intersections.diagonal()[:, None] + intersections.diagonal() - intersections
    )

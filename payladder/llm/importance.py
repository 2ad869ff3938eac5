"""Data selection with importance resampling (DSIR; Xie et al., NeurIPS 2023).

Two generative bag-of-n-grams models are fitted on hashed unigrams and bigrams: a target model on documents labelled
good, and a raw model on the whole corpus. A document's importance weight is its likelihood ratio under the two.
Adding Gumbel noise to the log weights and taking the top k samples k documents by weight, without replacement.

A few toxic words in otherwise good text barely affect a ratio over all n-grams. Raw text is therefore modelled as a
mixture with a second component fitted on documents labelled toxic. Documents that fit either component get a low
weight.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payladder.functions.expressions import Sql, case_when, named_columns, with_columns
from payladder.llm import arrays
from payladder.llm.corpus import (
    TEXT,
    TEXT_HASH,
    join_documents,
    write_checkpoint,
    with_rank,
)
from payladder.llm.workers import Batches, map_batches, aggregate_counts

_UNLABELLED, _POOR, _TOXIC, _GOOD = range(4)
_SCORES_SCHEMA = "doc_id bigint, text_hash bigint, label int, n_grams bigint, against_corpus double, against_toxic double"
_BATCH_BYTES = 1 << 19
# A batch only reaches this size if it ends with a very long text, which is then processed in slices.
_SLICE_BYTES = 2 * _BATCH_BYTES

# Toxic words are rare, so the unigram models use this many times more buckets to limit collisions with common words.
_BUCKET_REFINEMENT = 4
# The toxic component equals the target model, except for words over e ** 1.5 times as frequent in toxic documents.
_SIGNAL_THRESHOLD = 1.5

# A token is a run of punctuation or a run of other non-whitespace bytes.
_BYTE_KINDS = (~arrays.is_whitespace(np.arange(256))).astype(np.uint8)
_BYTE_KINDS[list(string.punctuation.encode())] = 2


class _BagOfNgrams(NamedTuple):
    """Sparse feature counts for a batch in coordinate (COO) format. ``times`` adds up over duplicate entries."""

    rows: np.ndarray
    buckets: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, hashes: np.ndarray, num_buckets: int) -> _BagOfNgrams:
        return cls(
            rows,
            (((hashes >> 32) * np.uint64(num_buckets)) >> 32).view(np.int64),
            np.ones_like(rows),
        )

    def of_rows(self, row_mask: np.ndarray) -> _BagOfNgrams:
        indices = np.flatnonzero(row_mask[self.rows])
        return _BagOfNgrams(*(column[indices] for column in self))

    def tallied(self, *others: _BagOfNgrams) -> _BagOfNgrams:
        """Merge with ``others`` and sum the counts into one entry per row and bucket."""
        rows, buckets, counts = map(np.concatenate, zip(self, *others, strict=True))
        keys, inverse = np.unique(rows << 32 | buckets, return_inverse=True)
        return _BagOfNgrams(
            keys >> 32, keys & 0xFFFFFFFF, np.bincount(inverse, counts).astype(np.int64)
        )

    def add_to(self, counts: np.ndarray) -> None:
        np.add.at(counts, self.buckets, self.times)


@dataclass(frozen=True)
class ImportanceResampler:
    """Sample a ``keep_share`` fraction of the documents or, by default, as many as are classified as good.

    The supervised models are fitted on at most ``max_labels`` labels, sampled by hash. This also bounds the data
    that is broadcast or collected, apart from ten counts for each of the ``buckets``. The target model is smoothed
    towards the raw model with ``smoothing`` pseudo-counts per bucket. Toxic words are rare, so their log ratio is
    scaled by ``toxic_emphasis``. When fitting a decision threshold, rejecting a good document costs ``caution``
    times as much as keeping a bad one. Sampling is deterministic for a given ``seed``.

    ``labels`` has a ``doc_id`` and the 0/1 columns ``quality`` and ``toxic``. If a document has several labels, the
    worst is used, and nulls are ignored. Without both good and bad labels, no threshold is fitted and every document
    with at least one token counts as good. Null, empty and blank texts have a null weight and are never selected.
    Texts are never truncated. Null ids are scored like any other. Duplicate rows share the same random draw and are
    kept or dropped together. Other columns are ignored. Empty input gives an empty result.
    """

    keep_share: float | None = None
    buckets: int = 1 << 18
    max_labels: int = 100_000
    smoothing: float = 2.0
    toxic_emphasis: float = 30.0
    caution: float = 10.0
    seed: int = 0

    def weigh(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash``, ``n_grams``, ``log_weight``, ``draw`` and ``kept`` for each input row."""
        scores_df = write_checkpoint(self._scores(docs, labels))
        log_weight, is_calibrated = self._log_weight(scores_df)
        uniform = f"(shiftrightunsigned(xxhash64({self.seed:d}, doc_id, text_hash), 12) + 0.5D) / {2**52}D"
        weighted_df = with_columns(
            scores_df, log_weight=f"IF(n_grams > 0, {log_weight}, NULL)"
        )
        draws_df = with_columns(weighted_df, draw=f"log_weight - ln(-ln({uniform}))")
        if self.keep_share is not None:
            sample_size_expr = f"least(count(draw), CAST(round(count(*) * {self.keep_share!r}D) AS BIGINT))"
        else:
            sample_size_expr = (
                "count_if(log_weight >= 0)" if is_calibrated else "count(draw)"
            )
        cutoff = _kth_largest(
            draws_df.filter("draw IS NOT NULL").select("draw"),
            draws_df.selectExpr(sample_size_expr).first()[0],
        )
        is_selected = "false" if cutoff is None else f"nvl(draw >= {cutoff!r}D, false)"
        return draws_df.selectExpr(
            "doc_id",
            "text_hash",
            "n_grams",
            "log_weight",
            "draw",
            f"{is_selected} AS kept",
        )

    def select(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the selected rows of ``docs`` with all their columns."""
        selected_keys_df = (
            self.weigh(docs, labels)
            .filter("kept")
            .select("doc_id", "text_hash")
            .distinct()
        )
        return join_documents(selected_keys_df, docs).select("document.*")

    def _scores(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        label_expr = case_when(
            [
                ("quality = 0", f"{_POOR}"),
                ("toxic = 1", f"{_TOXIC}"),
                ("quality = 1", f"{_GOOD}"),
            ]
        )
        doc_labels_df = (
            labels.groupBy("doc_id")
            .agg(*named_columns(label=f"min({label_expr})"))
            .dropna()
        )
        sample_df = write_checkpoint(
            doc_labels_df.orderBy(F.xxhash64(F.lit(self.seed), "doc_id")).limit(
                self.max_labels
            )
        )
        texts_df = docs.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id",
            f"{TEXT_HASH} AS text_hash",
            f"CAST({TEXT} AS BINARY) AS text",
        ).join(F.broadcast(sample_df), "doc_id", "left")
        counts = aggregate_counts(
            texts_df.select("text", "label"),
            self._count,
            (2 + 2 * _BUCKET_REFINEMENT) * self.buckets,
        )
        score_fn = partial(
            self._score, counts=docs.sparkSession.sparkContext.broadcast(counts)
        )
        return map_batches(texts_df, score_fn, _SCORES_SCHEMA)

    def _log_weight(self, scores_df: DataFrame) -> tuple[Sql, bool]:
        """Return the log ratio against the mixture, and whether it is calibrated so zero separates good from bad."""
        bad_label_by_col = {"against_corpus": _POOR, "against_toxic": _TOXIC}
        grouped = scores_df.filter("label IS NOT NULL AND n_grams > 0").groupBy(
            "doc_id", "label"
        )
        means = grouped.agg(
            *named_columns(**{col: f"min({col} / n_grams)" for col in bad_label_by_col})
        ).toArrow()
        labels = np.asarray(means["label"])
        thresholds = []
        for col, bad_label in bad_label_by_col.items():
            mask = np.isin(labels, (bad_label, _GOOD))
            thresholds.append(
                find_rejection_threshold(
                    np.asarray(means[col])[mask], labels[mask] == _GOOD, self.caution
                )
            )

        # A per-n-gram penalty models target texts as shorter than raw ones, so length alone does not add weight.
        terms = [
            f"({scale!r}D * ({col} - n_grams * {threshold!r}D))"
            for col, threshold, scale in zip(
                bad_label_by_col, thresholds, (1.0, self.toxic_emphasis), strict=True
            )
            if threshold is not None
        ]
        if len(terms) == 2:
            return "least({0}, {1}) - log1p(exp(-abs({0} - {1})))".format(*terms), True
        return (terms[0], True) if terms else ("against_corpus", False)

    def _bags(self, texts: pa.Array) -> tuple[_BagOfNgrams, _BagOfNgrams]:
        """Return two bags of hashed features: unigrams plus bigrams, and unigrams alone in finer buckets.

        Slices of a long text are merged incrementally, so its bags never have more entries than there are buckets.
        """
        bags = None
        token_rows = np.zeros(0, np.int64)
        tokens = np.zeros(0, np.uint64)
        for rows, hashes in _iter_token_slices(texts):
            # Carry over the previous slice's last token to form the bigram that spans the boundary.
            token_rows = np.append(token_rows[-1:], rows)
            tokens = np.append(tokens[-1:], hashes)
            same_row = token_rows[1:] == token_rows[:-1]
            ngrams = np.append(
                hashes, (tokens[:-1] * arrays.HASH_MULTIPLIER + tokens[1:])[same_row]
            )
            slice_bags = (
                _BagOfNgrams.of(
                    np.append(rows, token_rows[1:][same_row]), ngrams, self.buckets
                ),
                _BagOfNgrams.of(rows, hashes, _BUCKET_REFINEMENT * self.buckets),
            )
            bags = (
                slice_bags
                if bags is None
                else tuple(map(_BagOfNgrams.tallied, bags, slice_bags))
            )
        return bags

    def _models(self, counts: np.ndarray) -> list[np.ndarray]:
        """Split ``counts`` into views of corpus n-grams, target n-grams, good unigrams and toxic unigrams."""
        return np.split(counts, self.buckets * np.array([1, 2, 2 + _BUCKET_REFINEMENT]))

    def _count(self, batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros((2 + 2 * _BUCKET_REFINEMENT) * self.buckets, np.int64)
        corpus, target, good, toxic = self._models(counts)
        for sub_batch in arrays.split_batches([batch], _BATCH_BYTES):
            (ngrams, unigrams), labels = self._bags(sub_batch["text"]), _get_labels(
                sub_batch
            )
            ngrams.add_to(corpus)
            ngrams.of_rows(labels == _GOOD).add_to(target)
            unigrams.of_rows(labels == _GOOD).add_to(good)
            unigrams.of_rows(labels == _TOXIC).add_to(toxic)
        return counts

    def _score(self, batches: Batches, counts: Broadcast) -> Batches:
        corpus, target, good, toxic = self._models(counts.value)
        target_ratio = _LogLikelihoodRatio(
            target,
            corpus,
            target.sum() / max(corpus.sum(), 1),
            self.smoothing,
            (_GOOD, None),
        )
        toxic_ratio = _LogLikelihoodRatio(
            toxic,
            good,
            toxic.sum() / max(good.sum(), 1),
            1.0,
            (_TOXIC, _GOOD),
            floor=_SIGNAL_THRESHOLD,
        )
        for batch in arrays.split_batches(batches, _BATCH_BYTES):
            (ngrams, unigrams), labels = self._bags(batch["text"]), _get_labels(batch)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("doc_id", "text_hash", "label")},
                    "n_grams": np.bincount(
                        ngrams.rows, ngrams.times, len(batch)
                    ).astype(np.int64),
                    "against_corpus": target_ratio.per_row(ngrams, labels),
                    "against_toxic": -toxic_ratio.per_row(unigrams, labels),
                }
            )


@dataclass
class _LogLikelihoodRatio:
    """Smoothed log ratio of ``upper`` to ``lower`` counts, with ``scale`` normalising ``lower`` to the same total.

    ``labels`` gives the label each model was fitted on, or ``None`` for the whole corpus. If ``floor`` is set, only
    the amount by which a log ratio exceeds it contributes.
    """

    upper: np.ndarray
    lower: np.ndarray
    scale: float
    smoothing: float
    labels: tuple[int, int | None]
    floor: float | None = None

    def __post_init__(self) -> None:
        self._by_bucket = self._of(self.upper, self.lower)

    def per_row(self, bag: _BagOfNgrams, labels: np.ndarray) -> np.ndarray:
        """Sum the log ratios per row. Labelled rows use leave-one-out counts to stay comparable to unlabelled rows."""
        sums = np.bincount(
            bag.rows, bag.times * self._by_bucket[bag.buckets], len(labels)
        ).astype(float)
        for side, label in enumerate(self.labels):
            if label is not None:
                rows, buckets, row_counts = bag.of_rows(labels == label).tallied()
                leave_one_out = self._of(
                    self.upper[buckets] - row_counts * (side == 0),
                    self.lower[buckets] - row_counts * (side == 1),
                )
                sums += np.bincount(
                    rows,
                    row_counts * (leave_one_out - self._by_bucket[buckets]),
                    len(labels),
                )
        return sums

    def _of(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        log_ratios = np.log(
            (numerator + self.smoothing) / (denominator * self.scale + self.smoothing)
        )
        return (
            log_ratios if self.floor is None else np.maximum(log_ratios - self.floor, 0)
        )


def find_rejection_threshold(
    scores: np.ndarray, is_good: np.ndarray, caution: float
) -> float | None:
    """Return the lowest-cost rejection threshold, midway between two scores, or ``None`` if none reduces the cost."""
    if is_good.all() or not is_good.any():
        return None
    unique_scores, ranks = np.unique(scores, return_inverse=True)
    gains = np.bincount(ranks, np.where(is_good, -caution, 1.0)).cumsum()[:-1]
    if gains.max(initial=0) <= 0:
        return None
    return float(unique_scores[gains.argmax() : gains.argmax() + 2].mean())


def _get_labels(batch: pa.RecordBatch) -> np.ndarray:
    return batch["label"].fill_null(_UNLABELLED).to_numpy()


def _iter_token_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all tokens in one or more slices, never splitting a token."""
    data, offsets = arrays.byte_view(texts)
    for slice_start, slice_end in pairwise([0, *_find_slice_ends(data)]):
        chunk = data[slice_start:slice_end]
        chunk_offsets = offsets.clip(slice_start, slice_end) - slice_start
        starts, ends = arrays.token_bounds(_BYTE_KINDS[chunk], chunk_offsets)
        yield np.arange(len(texts)).repeat(
            np.diff(starts.searchsorted(chunk_offsets))
        ), arrays.hash_spans(chunk, starts, ends)


def _find_slice_ends(data: np.ndarray) -> list[int]:
    if len(data) <= _SLICE_BYTES:
        return [len(data)]
    is_run_end = np.append(np.diff(_BYTE_KINDS[data]) != 0, True)
    ends = {
        pos + int(is_run_end[pos:].argmax()) + 1
        for pos in range(_SLICE_BYTES, len(data), _SLICE_BYTES)
    }
    return sorted({*ends, len(data)})


def _kth_largest(draws_df: DataFrame, k: int) -> float | None:
    """Return the k-th largest ``draw``. Uses a rank rather than a limit because k can be most of the corpus."""
    ranked_df = with_rank(
        with_columns(draws_df, negated="-draw"), ["negated"], "larger"
    )
    return ranked_df.filter(f"larger = {k - 1:d}").selectExpr("max(draw)").first()[0]

"""Mix sources according to target weights, producing shards that are each a representative sample of the mixture.

1. Each source is assigned a target word count and sampled in seeded random order, for several epochs if needed.
2. The documents sampled from a source are split into blocks. The block count is the source's quota.
3. Quotas are split along a binary tree over the shards. At each node, a multivariate hypergeometric draw sets how
   many blocks of each source go left, so quotas are met exactly and shards are distributed as in a global shuffle.
4. Each shard receives a disjoint subset of every source's permuted blocks and shuffles its rows locally.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payladder.functions.expressions import named_columns, with_columns
from payladder.llm import arrays
from payladder.llm.corpus import (
    TEXT,
    TEXT_HASH,
    WORD_PATTERN,
    join_documents,
    with_running_total,
    write_checkpoint,
    compute_task_count,
    with_rank,
)
from payladder.llm.workers import Batches, map_batches
from payladder.relational.joins import lookup_join

_ROWS_PER_SLICE = 1_000_000
_SHARDS_PER_TRAVERSAL = 64
_DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash", "source")


@dataclass(frozen=True)
class Mixture:
    """A sampling plan. ``sizes`` and ``draws`` identify documents by ``doc_id``, ``text_hash`` and ``source``.

    ``sizes`` holds each document's word count (``size``), its duplicate count (``rows``), and the ``source_size`` and
    ``target`` of its source. ``draws`` has one row per sampled occurrence, with ``size``, ``shard`` and ``position``.
    """

    docs: DataFrame
    sizes: DataFrame
    draws: DataFrame

    def documents(self) -> DataFrame:
        """Return the sampled rows with all input columns, partitioned by shard and in shuffled order within each."""
        joined_df = join_documents(self.draws, self.docs).filter(
            "source <=> CAST(document.source AS STRING)"
        )
        return (
            joined_df.repartition("shard")
            .sortWithinPartitions("shard", "position")
            .select("document.*")
        )


@dataclass(frozen=True)
class SourceMixer:
    """Allocates ``budget`` times the corpus word count to sources, sampling a document at most ``max_epochs`` times.

    Blocks hold about ``block_words`` words. The shard count is at least ``min_shards`` and grows if shards would
    exceed ``shard_words`` words. Any number of sources is supported; each task splits the quotas of about
    ``pool_sources`` of them. The result depends on ``seed`` but not on the input partitioning.
    """

    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    min_shards: int = 256
    shard_words: int = 20_000_000
    pool_sources: int = 65_536
    seed: int = 0

    def mix(
        self, docs: DataFrame, weights: Mapping[str | None, float] | DataFrame
    ) -> Mixture:
        """Build the sampling plan. ``weights`` is a mapping or a DataFrame with one ``weight`` row per ``source``.

        A null ``source`` is treated like any other, and sources without a weight are not sampled.
        Documents are never truncated, so a source can miss its target by half a document. Null, empty and blank
        texts have size 0 and are never sampled. IDs may be null. Rows with the same ID, source and text are
        sampled together. Other columns pass through unchanged. Empty input produces an empty mixture.
        """
        word_counts_df = docs.selectExpr(
            "doc_id",
            f"{TEXT_HASH} AS text_hash",
            "CAST(source AS STRING) AS source",
            f"CAST(regexp_count({TEXT}, {WORD_PATTERN}) AS BIGINT) AS size",
        )
        unique_docs_df = write_checkpoint(
            word_counts_df.groupBy(*_DOCUMENT_KEY_COLUMNS, "size").agg(
                *named_columns(rows="count(*)")
            )
        )
        if isinstance(weights, Mapping):
            weight_rows = [
                (source, float(weight)) for source, weight in weights.items()
            ]
            weights = docs.sparkSession.createDataFrame(
                weight_rows, "source string, weight double"
            )
        totals_df = unique_docs_df.groupBy("source").agg(
            *named_columns(source_size="sum(size * rows)", units="count(*)")
        )
        sources_df = self._with_targets(
            write_checkpoint(_join_on_source(totals_df, weights).fillna({"weight": 0}))
        )
        target_words, max_source_docs, num_sources = sources_df.selectExpr(
            "nvl(sum(target), 0)", "nvl(max(units), 0)", "count(*)"
        ).first()

        sizes_df = _join_on_source(
            unique_docs_df, sources_df.select("source", "source_size", "target")
        )
        draws_df = self._take(
            sizes_df, slices=max(256, max_source_docs // _ROWS_PER_SLICE)
        )
        sampled_df = write_checkpoint(
            with_columns(draws_df, block=f"words_before DIV {self.block_words:d}")
        )
        shards = max(self.min_shards, ceil(target_words / self.shard_words))
        sharded_df = self._with_shards(
            sampled_df, shards, pools=1 + num_sources // self.pool_sources
        )
        position_expr = (
            f"xxhash64({self.seed:d}, epoch, source, doc_id, text_hash) AS position"
        )
        return Mixture(
            docs,
            sizes_df,
            sharded_df.selectExpr(
                *_DOCUMENT_KEY_COLUMNS, "size", "shard", position_expr
            ),
        )

    def _with_targets(self, sources_df: DataFrame) -> DataFrame:
        """Allocate the budget by weight, redistributing the excess of capped sources until every target is feasible."""
        cap_expr = f"{self.max_epochs:d} * source_size"
        is_capped = "false"
        prev_num_capped = None
        while True:
            num_capped, remaining_budget, uncapped_weight = sources_df.selectExpr(
                f"count_if({is_capped})",
                f"nvl({self.budget!r}D * sum(source_size) - sum(IF({is_capped}, {cap_expr}, 0)), 0)",
                f"nvl(sum(IF({is_capped}, 0, weight)), 0)",
            ).first()
            share_expr = f"IF(weight > 0, nvl(try_divide({remaining_budget!r}D * weight, {uncapped_weight!r}D), double('inf')), 0D)"
            if prev_num_capped is not None and num_capped <= prev_num_capped:
                return with_columns(
                    sources_df, target=f"least({share_expr}, {cap_expr})"
                )
            is_capped = f"{share_expr} > {cap_expr}"
            prev_num_capped = num_capped

    def _take(self, sizes_df: DataFrame, slices: int) -> DataFrame:
        """Return one row per sampled occurrence of a document, with its word offset within the source's sample."""
        sort_key = f"shiftrightunsigned(xxhash64({self.seed:d}, doc_id, text_hash), 1)"
        candidates_df = with_columns(
            sizes_df.filter("size > 0"),
            lot=sort_key,
            slice=f"{sort_key} % {slices}",
            words="size * rows",
        )
        candidates_df = with_columns(candidates_df, origin="struct(source)")
        candidates_df = with_running_total(
            candidates_df, "origin", "slice", "lot, doc_id, text_hash", "words", "start"
        )
        rounded_target = "CAST(round(target) AS BIGINT)"
        candidates_df = write_checkpoint(
            with_columns(
                candidates_df,
                epochs=f"{rounded_target} DIV source_size",
                rest=f"{rounded_target} % source_size",
            )
        )

        # The final, partial epoch samples documents up to the first that does not fit, then fills the remaining gap.
        fits_expr = "start + words <= rest"
        remaining_df = candidates_df.filter(f"NOT {fits_expr}").select(
            "source", "slice", "start", "words", "rest"
        )
        gap_columns = named_columns(
            filled="start", gap="rest - start", excess="start + words - rest"
        )
        gaps_df = write_checkpoint(
            remaining_df.filter("start <= rest").select("source", *gap_columns)
        )
        fillers_df = write_checkpoint(
            with_columns(_select_gap_fillers(remaining_df, gaps_df), fills="true")
        )
        candidates_df = lookup_join(
            _join_on_source(candidates_df, gaps_df),
            fillers_df,
            ["source", "start"],
            nulls_match=True,
        )

        num_draws_expr = f"epochs + IF({fits_expr} OR fills, 1, 0)"
        draws_df = candidates_df.filter(f"{num_draws_expr} > 0").selectExpr(
            "*", f"explode(sequence(0, {num_draws_expr} - 1)) AS epoch"
        )
        offset_expr = "epoch * source_size + IF(epoch = epochs, least(start, filled), start) AS words_before"
        return draws_df.selectExpr(*_DOCUMENT_KEY_COLUMNS, "size", "epoch", offset_expr)

    def _with_shards(self, sampled_df: DataFrame, shards: int, pools: int) -> DataFrame:
        """Assign shards. Each task traverses the tree for a few shards and one pool, using only other pools' totals."""
        quotas_df = sampled_df.groupBy("source").agg(
            *named_columns(quota="max(block) + 1")
        )
        pooled_df = with_columns(quotas_df, pool=f"pmod(xxhash64(source), {pools:d})")
        pooled_df = write_checkpoint(
            with_columns(
                pooled_df,
                member="row_number() OVER (PARTITION BY pool ORDER BY source) - 1L",
            )
        )
        totals = np.zeros(pools, np.int64)
        for pool, total in pooled_df.groupBy("pool").sum("quota").collect():
            totals[pool] = total

        traversals_df = pooled_df.groupBy("pool").agg(
            *named_columns(quotas="sort_array(collect_list((member, quota))).quota")
        )
        traversals_df = traversals_df.selectExpr(
            "*",
            f"explode(sequence(0, {shards - 1:d}, {_SHARDS_PER_TRAVERSAL})) AS first_shard",
        )
        num_tasks = compute_task_count(
            sampled_df.sparkSession, int(totals.sum()), _ROWS_PER_SLICE
        )
        generate_blocks = partial(
            _generate_shard_blocks, totals=totals, shards=shards, seed=self.seed
        )
        schema = "shard bigint, pool bigint, member bigint, block bigint"
        blocks_df = map_batches(
            traversals_df.repartition(num_tasks, "pool", "first_shard"),
            generate_blocks,
            schema,
        )
        # Force a sort-merge join: Spark estimates the blocks' size from the few traversal rows and would broadcast them.
        return _join_on_source(sampled_df, pooled_df).join(
            blocks_df.hint("merge"), ["pool", "member", "block"]
        )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the distinct sources of ``docs``, in code point order with null last."""
    sources_df = docs.selectExpr("CAST(source AS STRING) AS source").distinct()
    ranked_df = with_rank(
        with_columns(sources_df, unnamed="source IS NULL"),
        ["unnamed", "source"],
        "rank",
    )
    weight_literals = ", ".join(f"{weight!r}D" for weight in weight_cycle)
    return ranked_df.selectExpr(
        "source", f"array({weight_literals})[rank % {len(weight_cycle)}] AS weight"
    )


def split_quotas(
    quotas: np.ndarray,
    shards: int,
    shard_range: range,
    seed: int,
    totals: np.ndarray | None = None,
    pool: int = 0,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the shard index and each source's first slot and slot count for the shards in ``shard_range``.

    The sources may be one ``pool`` of several, whose block counts are ``totals``. Each node then samples across pools
    and next within this pool, which is equivalent to one draw across all sources. Every node has its own seed, so
    tasks that traverse only part of the tree produce consistent results.
    """
    totals = quotas.sum(keepdims=True) if totals is None else totals
    num_blocks = int(totals.sum())
    stack = [(0, shards, np.zeros_like(quotas), quotas, totals)]
    while stack:
        low, high, first_slots, counts, pool_counts = stack.pop()
        if (
            high <= shard_range.start
            or low >= shard_range.stop
            or not pool_counts[pool]
        ):
            continue
        if high - low == 1:
            yield low, first_slots, counts
            continue
        middle = (low + high) // 2
        left_pool_counts = sample_hypergeometric(
            pool_counts,
            num_blocks * middle // shards - num_blocks * low // shards,
            [seed, low, high],
        )
        left_counts = sample_hypergeometric(
            counts, left_pool_counts[pool], [seed, low, high, pool + 1]
        )
        stack += [
            (
                middle,
                high,
                first_slots + left_counts,
                counts - left_counts,
                pool_counts - left_pool_counts,
            ),
            (low, middle, first_slots, left_counts, left_pool_counts),
        ]


def sample_hypergeometric(
    counts: np.ndarray, size: int, seed: Sequence[int]
) -> np.ndarray:
    """Sample ``size`` items without replacement and return the count per category. Supports counts of any magnitude.

    Items are selected by independent Bernoulli trials, and any surplus or shortfall is corrected the same way until
    the size is exact. Every step treats items symmetrically, so all subsets of the final size are equally likely.
    """
    rng = np.random.default_rng(seed)
    nonzero_indices = counts.nonzero()[0]
    result = np.zeros_like(counts)
    sampled = result[nonzero_indices]
    while shortfall := size - sampled.sum():
        eligible = counts[nonzero_indices] - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(
            eligible, abs(shortfall) / eligible.sum()
        )
    result[nonzero_indices] = sampled
    return result


def _select_gap_fillers(remaining_df: DataFrame, gaps_df: DataFrame) -> DataFrame:
    """Greedily fill each gap with the longest remaining documents that fit, returning their ``source`` and ``start``.

    The first remaining document is selected instead if it overshoots by less than the gap they would leave. Selection
    runs on the histogram of document sizes, which has fewer than sqrt(2n) bins for n words.
    """
    size_counts_df = (
        _join_on_source(remaining_df, gaps_df)
        .filter("words <= gap")
        .groupBy("source", "words")
        .count()
    )
    histograms_df = size_counts_df.groupBy("source").agg(
        *named_columns(sizes="sort_array(collect_list((words, count)), false)")
    )
    fill_count_expr = "least(own.count, sofar.gap DIV own.words)"
    plan_expr = f"""aggregate(
        nvl(sizes, array()),
        struct(gap, CAST(array() AS ARRAY<STRUCT<words: BIGINT, wanted: BIGINT>>) AS chosen),
        (sofar, own) -> IF(own.words > sofar.gap, sofar, struct(
            sofar.gap - {fill_count_expr} * own.words AS gap,
            sofar.chosen || array(struct(own.words AS words, {fill_count_expr} AS wanted)) AS chosen
        ))
    )"""
    plans_df = write_checkpoint(
        with_columns(_join_on_source(gaps_df, histograms_df), plan=plan_expr).drop(
            "sizes"
        )
    )
    selected_sizes_df = plans_df.filter("plan.gap <= excess").selectExpr(
        "source", "inline(plan.chosen)"
    )
    matched_df = lookup_join(
        remaining_df, selected_sizes_df, ["source", "words"], "inner", nulls_match=True
    )
    ranked_df = with_running_total(
        with_columns(matched_df, kind="(source, words)"),
        "kind",
        "slice",
        "start",
        "1",
        "place",
    )
    overshoot_df = plans_df.filter("plan.gap > excess").select("source", "filled")
    return (
        ranked_df.filter("place < wanted").select("source", "start").union(overshoot_df)
    )


def _generate_shard_blocks(
    batches: Batches, totals: np.ndarray, shards: int, seed: int
) -> Batches:
    for pool, quota_list, first_shard in (
        row for batch in batches for row in zip(*batch.columns, strict=True)
    ):
        quotas = quota_list.values.to_numpy()
        shard_range = range(
            first_shard.as_py(), first_shard.as_py() + _SHARDS_PER_TRAVERSAL
        )
        # Map slots to blocks with an affine permutation: a random stride coprime to the quota, plus a random shift.
        strides, shifts = np.random.default_rng([seed, pool.as_py()]).integers(
            1, quotas + 1, (2, len(quotas))
        )
        while (not_coprime := np.gcd(strides, quotas) > 1).any():
            strides += not_coprime
        for shard, first_slots, counts in split_quotas(
            quotas, shards, shard_range, seed, totals, pool.as_py()
        ):
            members = np.arange(len(quotas)).repeat(counts)
            blocks = (
                arrays.ranges(first_slots, counts).astype(object) * strides[members]
                + shifts[members]
            ) % quotas[members]
            columns = [
                np.full(len(members), shard),
                pa.repeat(pool, len(members)),
                members,
                blocks.astype(np.int64),
            ]
            yield pa.record_batch(columns, names=["shard", "pool", "member", "block"])


def _join_on_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return lookup_join(df, lookup_df, ["source"], nulls_match=True)

"""Weighted MinHash document fingerprints using improved consistent weighted sampling (Ioffe, ICDM 2010).

Each text is a bag of lower-cased words with weight 1 + ln(occurrences). Two fingerprints match on a sample with
probability sum(min(weights)) / sum(max(weights)), the generalised Jaccard similarity of the texts.

Only built-in Spark functions are used. Term frequencies are computed within each document's row and samples are
aggregated map-side, so only one row per document is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payladder.functions.expressions import Sql, named_columns, with_columns_no_pushdown
from payladder.llm.corpus import TEXT, TEXT_HASH, WORD_PATTERN, write_checkpoint
from payladder.llm.neighbours import with_previous_doc_value

# Each sample is stored as this many hex digits of its hash, so different samples collide with probability 1/65,536.
_HEX_DIGITS_PER_SAMPLE = 4
_SAMPLE_BITS = 4 * _HEX_DIGITS_PER_SAMPLE
_SAMPLE_MASK = 2**_SAMPLE_BITS - 1


def fingerprint_documents(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    num_samples: int = 32,
    seed: int = 0,
    *,
    counted: bool = False,
) -> DataFrame:
    """Return each document's ``keys`` and ``fingerprint``, a string of four hex digits per sample.

    The fingerprint depends only on the full text. Null, empty and blank texts are all treated as a single sentinel
    term that appears in no other text. Keys may be null. Rows with the same keys and text are deduplicated, and if
    ``counted`` is set, their count is returned as ``copies``. Other columns are ignored, a key with the same name as
    an output column is overwritten, and empty input gives an empty result.
    """
    texts_df = docs.select(
        F.struct(*keys).alias("document"),
        *named_columns(text_hash=TEXT_HASH, text=TEXT),
    )
    words = f"regexp_extract_all(lower(text), {WORD_PATTERN}, 0)"
    hashed_df = with_columns_no_pushdown(
        texts_df,
        hashes=f"sort_array(transform({words}, word -> xxhash64({seed:d}, word)))",
    )
    is_run_boundary = (
        "place -> place = 0 OR NOT get(hashes, place) <=> hashes[place - 1]"
    )
    runs_df = with_columns_no_pushdown(
        hashed_df.drop("text"),
        runs=f"filter(sequence(0, size(hashes)), {is_run_boundary})",
    )
    to_term_count = "(start, run) -> struct(run, hashes[start] AS term, runs[run + 1] - start AS occurrences)"
    bags_df = with_columns_no_pushdown(
        runs_df, bag=f"transform(slice(runs, 1, size(runs) - 1), {to_term_count})"
    )

    terms_df = bags_df.selectExpr(
        "document", "text_hash", "inline_outer(bag)"
    ).selectExpr(
        "document",
        "text_hash",
        "run",
        "nvl(term, 0L) AS term",
        "nvl(ln(1 + ln(occurrences)), 0D) AS log_weight",
    )
    minhash_aggs = {
        f"draw_{i}": f"min({_weighted_minhash_expr(i)})" for i in range(num_samples)
    }
    hex_digits = ", ".join(
        f"lpad(hex({name} & {_SAMPLE_MASK}), {_HEX_DIGITS_PER_SAMPLE}, '0')"
        for name in minhash_aggs
    )
    minhash_df = terms_df.groupBy("document", "text_hash").agg(
        *named_columns(**minhash_aggs, copies="count_if(nvl(run, 0) = 0)")
    )
    result = F.col("document").withField(
        "fingerprint", F.expr(f"lower(concat({hex_digits}))")
    )
    if counted:
        result = result.withField("copies", F.col("copies"))
    return minhash_df.select(result.alias("result")).select("result.*")


def compare_revisions(docs: DataFrame) -> DataFrame:
    """Estimate the similarity of each ``text`` to its ``edited`` version and, as a baseline, to an unrelated text.

    Returns one row per input row: ``doc_id``, the text's ``n_chars`` and ``fingerprint``, ``edited_sha256``,
    ``edited_fingerprint``, ``near_edited`` (similarity to the edited version) and ``near_next`` (similarity to the
    text with the next smaller id). The smallest id wraps around to the largest, and null ids sort as the largest.

    Null texts are treated as empty, and texts are never truncated. Rows with the same id are ordered by text hash, so
    duplicate rows are adjacent. Other columns are ignored. Empty input gives an empty result.
    """
    edited_text = "coalesce(CAST(edited AS STRING), '')"
    metadata_exprs = {
        "n_chars": f"BIGINT(char_length({TEXT}))",
        "edited_sha256": f"sha2({edited_text}, 256)",
        "tie": TEXT_HASH,
    }
    enriched_df = with_columns_no_pushdown(
        docs.select("doc_id", "text", "edited"), **metadata_exprs
    )
    key_cols = ["doc_id", *metadata_exprs]
    texts_df = enriched_df.selectExpr(
        *key_cols, f"stack(2, false, {TEXT}, true, {edited_text}) AS (is_edited, text)"
    )
    pivot_aggs = named_columns(
        fingerprint="max(IF(is_edited, NULL, fingerprint))",
        edited_fingerprint="max(IF(is_edited, fingerprint, NULL))",
    )
    grouped = fingerprint_documents(
        texts_df, [*key_cols, "is_edited"], counted=True
    ).groupBy(*key_cols, "copies")
    exploded_df = write_checkpoint(grouped.agg(*pivot_aggs)).selectExpr(
        "*", "explode(sequence(1, copies)) AS copy"
    )
    return with_previous_doc_value(
        exploded_df, "fingerprint", "next_fingerprint", "(tie, edited_sha256)"
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        estimate_similarity("fingerprint", "edited_fingerprint").alias("near_edited"),
        estimate_similarity("fingerprint", "next_fingerprint").alias("near_next"),
    )


def estimate_similarity(left: Sql, right: Sql) -> Column:
    """Estimate the similarity of two texts as the fraction of matching samples in their fingerprints."""
    left_samples, right_samples = (
        f"regexp_extract_all({side}, '.{{{_HEX_DIGITS_PER_SAMPLE}}}', 0)"
        for side in (left, right)
    )
    match_count = f"size(array_remove(zip_with({left_samples}, {right_samples}, (one, two) -> one = two), false))"
    return F.expr(f"{match_count} * {_HEX_DIGITS_PER_SAMPLE} / char_length({left})")


def _weighted_minhash_expr(sample_index: int) -> Sql:
    """Build a term's MinHash value for one sample: ln(a) in the high bits and a hash of (term, t) in the low bits.

    Taking the minimum therefore selects the term with the smallest a. r and c are Gamma(2, 1) and beta is uniform.
    All three depend only on the term and the sample index.
    """
    hash1 = f"xxhash64(term ^ {2 * sample_index})"
    hash2 = f"xxhash64(term ^ {2 * sample_index + 1})"
    r = f"(-ln({_uniform_from_bits(hash1, 0, 21)} * {_uniform_from_bits(hash1, 21, 21)}))"
    c = f"(-ln({_uniform_from_bits(hash2, 0, 32)} * {_uniform_from_bits(hash2, 32, 32)}))"
    beta = _uniform_from_bits(hash1, 42, 22)
    t = f"floor(log_weight / {r} + {beta})"
    log_a = f"ln({c}) - {r} * ({t} - {beta} + 1D)"
    return f"shiftleft(floor(({log_a}) * {2**36}D), {_SAMPLE_BITS}) | (xxhash64({hash2} ^ {t}) & {_SAMPLE_MASK})"


def _uniform_from_bits(bits: Sql, offset: int, width: int) -> Sql:
    """Map ``width`` bits of ``bits``, starting at ``offset``, to a uniform value in the open interval (0, 1)."""
    return f"(((shiftrightunsigned({bits}, {offset}) & {2**width - 1}L) + 0.5D) * {2.0**-width!r}D)"

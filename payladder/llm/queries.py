"""Queries that run each operator with production settings on a directory of ``documents``, ``labels`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payladder.functions.expressions import literal, named_columns
from payladder.llm import simhash
from payladder.llm.corpus import read_table
from payladder.llm.importance import ImportanceResampler
from payladder.llm.main_text import (
    TRAINING_PAGES,
    extract_main_text,
    train_content_model,
)
from payladder.llm.mixing import SourceMixer, Mixture, assign_cyclic_weights
from payladder.llm.packing import pack_documents
from payladder.llm.paragraph_dedup import ParagraphDedup
from payladder.llm.periodic_runs import collapse_runs
from payladder.llm.quality_rules import score_quality
from payladder.llm.suffix_dedup import remove_duplicate_substrings
from payladder.llm.url_filter import ALLOW, BLOCK, UrlFilter, UrlRule
from payladder.llm.vector_packing import VectorPacker
from payladder.llm.whitening import WhiteningModel
from payladder.relational.joins import lookup_join

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "byte_bpe_50k.json"

# The static rules of ``url_filters`` in DuckDB SQL. The verdict is null for URLs that fall back to path templates.
URL_RULE_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), located AS (
    SELECT page_id, IF(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS rest,
           split_part(split_part(rest, '?', 1), '#', 1) AS address, split_part(address, '/', 1) AS written_host,
           translate(written_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           address[length(written_host) + 1:] AS path
    FROM pages
)
SELECT page_id, page.host, page.path, rules.host || rules.path AS rule, verdict
FROM located AS page LEFT JOIN rules
    ON (page.host = rules.host OR page.host LIKE '%.' || rules.host) AND page.path LIKE rules.path || '%'
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# If the last segment of a page's URL path is numeric, it is assumed to be the id of the page's document.
_TRAILING_ID_PATTERN = literal(r"^[^?#]*/([0-9]+)(?:\.html|/)?(?:[?#]|$)")
_DOC_ID_FROM_URL = (
    f"try_cast(regexp_extract(url, {_TRAILING_ID_PATTERN}, 1) AS BIGINT) AS doc_id"
)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents; return removal counts and a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_substrings(docs, length=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component at Hamming distance up to 3."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and long passages found in earlier documents; return the remaining text and removal counts."""
    deduplicated_df = ParagraphDedup().removals(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        "text",
        "n_bytes",
        "n_bytes - octet_length(text) AS n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "paragraph_bytes",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics, its rule-based quality probability and whether it is kept."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = score_quality(read_table(spark, data_dir, "documents"))
    return scored_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to the purity of its path template.

    Each page inherits the label of its document.
    """
    pages = read_table(spark, data_dir, "pages")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AND NOT toxic <=> 1 AS good"
    )
    page_labels = lookup_join(
        pages.selectExpr("page_id", _DOC_ID_FROM_URL), labels, ["doc_id"], "inner"
    )
    return UrlFilter(URL_RULES).judge(pages, page_labels)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, targeting documents labelled good, and whether resampling keeps it."""
    weighted_df = ImportanceResampler().weigh(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    return weighted_df.select("doc_id", "kept", "n_grams", "log_weight", "draw")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using a model trained on a sample of pages with a known document."""
    pages = read_table(spark, data_dir, "pages")
    pages_with_id = pages.selectExpr(_DOC_ID_FROM_URL, "html").filter(
        "doc_id IS NOT NULL"
    )
    sample_ids = (
        pages_with_id.select("doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(TRAINING_PAGES)
    )
    sample_filter = f"doc_id IN ({', '.join(['NULL', *(literal(row.doc_id) for row in sample_ids.collect())])})"
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_content_model(
        pages_with_id.filter(sample_filter).join(docs.filter(sample_filter), "doc_id")
    )
    return extract_main_text(pages, model).selectExpr(
        "*", "CAST(char_length(text) AS BIGINT) AS n_chars"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that ``build_weighted_mixture`` samples from each document, with its source's size and target."""
    mixture = build_weighted_mixture(read_table(spark, data_dir, "documents"))
    key_cols = ["doc_id", "text_hash", "source"]
    sampled_df = mixture.draws.groupBy(*key_cols).agg(
        *named_columns(taken="sum(size)", first_shard="min(shard)")
    )
    joined_df = lookup_join(
        mixture.sizes, sampled_df, key_cols, nulls_match=True
    ).selectExpr("*", "explode(sequence(1, rows))")
    return joined_df.fillna({"taken": 0}).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_shard"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; return each chunk's position and a checksum of its token ids."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(), capacity=2048
    ).drop("ids")


def vector_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and 64 segments; return each chunk's position.

    Plain documents have no prompt, so every token counts towards the loss. They may be split to fill a gap of
    more than 16 tokens.
    """
    packer = VectorPacker(
        max_tokens=2048, max_segments=64, max_loss_tokens=2048, max_gap=16
    )
    chunks_df = packer.pack(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(), end_id=1
    )
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its longest run, and digests of all runs and of the collapsed text.

    Ties for the longest run are broken by earliest start, then by shortest period.
    """
    longest_run_expr = "get(runs, CAST(array_position(runs.length, array_max(runs.length)) AS INT) - 1) AS longest"
    run_lines_expr = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n')"
    collapsed_df = collapse_runs(docs, min_words=12).selectExpr("*", longest_run_expr)
    return collapsed_df.selectExpr(
        "doc_id",
        "CAST(size(runs) AS BIGINT) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
        "sha2(text, 256) AS collapsed_sha256",
    )


def build_whitening_report(vectors: DataFrame) -> DataFrame:
    """Project integer vectors onto up to 32 whitened components; return one row per value, with fit diagnostics."""
    model = WhiteningModel.fit(vectors, max_components=32)
    variance_ratios = ", ".join(f"{ratio!r}D" for ratio in model.explained.tolist())
    components_df = model.transform(vectors).selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, whitened)"
    )
    return components_df.selectExpr(
        "vec_id",
        "place + 1 AS component",
        f"{model.mean.count:d}L AS n",
        "deviation",
        "whitened",
        f"get(CAST(array({variance_ratios}) AS ARRAY<DOUBLE>), place) AS explained",
        f"{model.identity_error(vectors)!r}D AS identity_error",
    )


def build_weighted_mixture(docs: DataFrame) -> Mixture:
    """Mix sources with weights 5, 2, 1, 5, ... in name order, a budget of 150% of all words and at most two epochs each."""
    return SourceMixer(budget=1.5, max_epochs=2).mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


def get_tokenizer_path(directory: str | None = None) -> str:
    """Return the production tokenizer's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER)

"""Pipeline from raw documents to packed training sequences: filter, deduplicate documents and passages, mix and pack.

Every stage takes a SparkSession, the output of the previous stage and the directory of the input tables. All but
the last preserve the input columns. Extra columns may have any name and contain nulls. Texts are never
truncated, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payladder.llm import queries
from payladder.llm.corpus import run_checkpointed_steps, read_table
from payladder.llm.importance import ImportanceResampler
from payladder.llm.packing import pack_documents
from payladder.llm.paragraph_dedup import ParagraphDedup
from payladder.llm.simhash import drop_near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality and toxic documents by importance resampling against the ``labels`` table.

    Null, empty and blank texts are dropped. Null ids are scored normally, and duplicates are kept or dropped together.
    """
    return ImportanceResampler().select(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each cluster of exact and near duplicates.

    Null, empty and blank texts form one cluster. Null ids sort last, ties on id are broken by a hash of
    the text, and identical rows collapse to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in earlier documents, drop documents that lose all words, and recompute ``n_chars``.

    Null and empty texts are kept as empty strings. Null ids sort last. Rows with the same id, including duplicate
    rows, are not deduplicated against each other.
    """
    deduped_df = ParagraphDedup().clean(docs)
    return (
        deduped_df.withColumn("n_chars", F.char_length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to meet its source's target, and return them in shuffled shards.

    A null source sorts last. Texts with no words are never sampled, null ids are sampled normally, and
    duplicate rows are sampled together.
    """
    return queries.build_weighted_mixture(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids, sequence and offset within that sequence.

    Null and empty texts yield only the EOS token. Duplicate rows and null ids are packed as separate documents.
    """
    return pack_documents(docs, queries.get_tokenizer_path(), capacity=2048)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written under ``spark.checkpoint.dir`` and read again."""
    return run_checkpointed_steps(
        read_table(spark, sf_dir, "documents"),
        (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES),
    )

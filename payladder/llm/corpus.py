"""Conventions shared by all operators: document keys, word tokenization and checkpointing.

A document is identified by its ``doc_id`` and ``text``. Null text is treated as empty, and null ids sort
last. Operators read only the columns they need, so other columns can have any name.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from payladder.functions.expressions import literal, with_columns
from payladder.relational.blocks import with_range_blocks
from payladder.sources.files import StagingDirectory
from payladder.sources.scratch import create_scratch_dir

WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
TEXT = "coalesce(CAST(text AS STRING), '')"
TEXT_HASH = f"xxhash64({TEXT})"
DOCUMENT_ORDER = f"coalesce(CAST(doc_id AS BIGINT), {2**63 - 1})"
DOCUMENT_KEY = ["seniority", "text_hash"]

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_STEP_CHECKPOINT_DIR: ContextVar[str | None] = ContextVar("step_folder", default=None)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def join_documents(results_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``results_df`` to ``docs`` on ``doc_id`` and ``text_hash``, adding each match as a ``document`` struct."""
    keyed_docs = docs.selectExpr(
        f"{DOCUMENT_ORDER} AS seniority",
        f"{TEXT_HASH} AS text_hash",
        "struct(*) AS document",
    )
    return with_columns(results_df, seniority=DOCUMENT_ORDER).join(
        keyed_docs, DOCUMENT_KEY
    )


@contextmanager
def lean(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to use small Arrow batches and delete shuffle files as soon as an action ends."""
    original_conf = {
        key: original
        for key, value in _LOW_FOOTPRINT_CONF.items()
        if (original := spark.conf.get(key)) != value
    }
    try:
        for key in original_conf:
            spark.conf.set(key, _LOW_FOOTPRINT_CONF[key])
        yield
    finally:
        for key, original in original_conf.items():
            spark.conf.set(key, original)


def write_checkpoint(rows: DataFrame, **options: int) -> DataFrame:
    """Write ``rows`` under ``spark.checkpoint.dir`` and read them back, so that no lost executor can change them."""
    spark = rows.sparkSession
    return _write_and_read_back(
        rows,
        f"{_STEP_CHECKPOINT_DIR.get() or create_scratch_dir(spark)}/rows-{uuid4().hex}",
        options,
    )


def run_checkpointed_steps(
    docs: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, checkpointing each result and then deleting the intermediate data that produced it."""
    spark, previous_dirs = docs.sparkSession, []
    scratch_dir = create_scratch_dir(spark)
    for step in steps:
        working_dir = StagingDirectory(spark, scratch_dir, "working")
        result_dir = StagingDirectory(spark, scratch_dir, "result")
        token = _STEP_CHECKPOINT_DIR.set(working_dir.path)
        try:
            docs = _write_and_read_back(step(docs), f"{result_dir.path}/rows", {})
        finally:
            _STEP_CHECKPOINT_DIR.reset(token)
        for directory in (working_dir, *previous_dirs):
            directory.remove()
        previous_dirs = [result_dir]
    return docs


def compute_task_count(
    spark: SparkSession, total_size: int | None, size_per_task: int
) -> int:
    """Return the number of tasks needed for ``total_size``, with ``spark.sql.shuffle.partitions`` as the minimum."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil((total_size or 0) / size_per_task),
    )


def with_running_total(
    rows: DataFrame,
    group_col: str,
    block_col: str,
    order_by: str,
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the sum of ``value_expr`` over preceding rows in the group, by ``block_col`` then ``order_by``.

    Rows are partitioned by block, so no single task has to hold a whole group. ``group_col`` and ``block_col`` must
    not contain nulls.
    """
    block_totals_df = (
        rows.selectExpr(group_col, block_col, f"{value_expr} AS _value")
        .groupBy(group_col, block_col)
        .sum("_value")
    )
    block_offsets_df = block_totals_df.toDF(group_col, block_col, "_size").selectExpr(
        group_col,
        block_col,
        f"sum(_size) OVER (PARTITION BY {group_col} ORDER BY {block_col}) - _size AS _start",
    )
    sum_within_block = f"sum({value_expr}) OVER (PARTITION BY {group_col}, {block_col} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) - {value_expr}"
    joined_df = with_columns(rows, _within=sum_within_block).join(
        block_offsets_df, [group_col, block_col]
    )
    return with_columns(joined_df, **{output_col: "_start + _within"}).drop(
        "_start", "_within"
    )


def with_rank(rows: DataFrame, order_cols: list[str], output_col: str) -> DataFrame:
    """Add ``output_col``: the zero-based global row number, ordered by ``order_cols``."""
    blocked_df = with_columns(with_range_blocks(rows, [], order_cols), _all="0")
    return with_running_total(
        blocked_df, "_all", "block", ", ".join(order_cols), "1", output_col
    ).drop("_all", "block")


def _write_and_read_back(
    rows: DataFrame, path: str, options: dict[str, int]
) -> DataFrame:
    with lean(rows.sparkSession):
        rows.write.options(**options).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

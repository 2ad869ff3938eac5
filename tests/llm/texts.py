"""Test data builders and shared helpers. All words, texts and pages here are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba de fi go hu ka lo mi né or pü qua ri so tu ve".split()
_STOP_WORDS = "the of and to in is that with".split()

# Column names that the operators use themselves, which could collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    "block seniority text_hash document kept removed n_bytes member fingerprint component_id good draw words "
    "size rows target taken shard position start length ids rank host path rule verdict shape _place"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, n_words: int) -> str:
    """Generate one line of random sentences. Texts from different seeds share no long word sequence."""
    rng, words = random.Random(seed), []
    for position in range(n_words):
        word = (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        words.append(word + "." if position % 11 == 10 else word)
    return " ".join(words)


def replace_words(text: str, *positions: int, word: str = "zzz") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = word
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, a very long text and word, duplicate rows and IDs, and extreme IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c"),
        (9004, "\n".join(generate_prose(9100 + line, 400) for line in range(100))),
        (9005, "x" * 70_000),
        (9006, generate_prose(9006, 80)),
        (9006, generate_prose(9006, 80)),
        (9007, generate_prose(9007, 60)),
        (9007, generate_prose(9008, 60)),
        (None, generate_prose(9006, 80)),
        (None, None),
        (-(2**63), "Ünï 漢字 🙂\u00a0two\x00 ÀB " * 9),
        (2**62, "Ünï 漢字 🙂\u00a0two\x00 ÀB " * 9),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(3)
        .selectExpr("*", *(f"'mine' AS `{n}`" for n in CONFLICTING_COLUMN_NAMES))
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(table[column].to_pylist() for column in columns), strict=True))


def to_sorted_rows(rows) -> list[tuple]:
    """Convert a DataFrame or iterable of rows to sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def seniority(doc_id: int | None) -> int:
    return 2**63 - 1 if doc_id is None else doc_id


def components(nodes: list, has_edge) -> dict:
    """Map each node to the nodes in its connected component, using brute-force pairwise comparison."""
    groups = {node: [node] for node in nodes}
    for i, u in enumerate(nodes):
        for v in nodes[:i]:
            if groups[u] is not groups[v] and has_edge(u, v):
                merged = groups[u] + groups[v]
                groups.update(dict.fromkeys(merged, merged))
    return groups

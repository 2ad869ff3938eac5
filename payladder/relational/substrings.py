"""Multi-pattern substring matching against a table of literal strings."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import DataFrame

from payladder.functions.expressions import (
    Sql,
    literal,
    named_columns,
    with_columns,
    with_columns_no_pushdown,
)
from payladder.relational.joins import lookup_join

MAX_INLINE_PATTERNS = 2_000

_BUCKET_PREFIX_LENGTH = 2
_JOIN_PREFIX_LENGTH = 4
_NUM_SALTS = 4096


def with_substring_matches(
    df: DataFrame,
    text_expr: Sql,
    patterns_df: DataFrame,
    max_inline: int = MAX_INLINE_PATTERNS,
) -> DataFrame:
    """Add ``found``, an unordered struct array of the ``patterns_df`` rows whose ``needle`` occurs in ``text_expr``.

    Up to ``max_inline`` patterns are inlined in the query plan to avoid a shuffle. Larger sets use an
    equi-join, with the same result. Null text matches no patterns.
    """
    pattern_rows = patterns_df.limit(max_inline + 1).collect()
    if len(pattern_rows) > max_inline:
        return _match_by_prefix_join(df, text_expr, patterns_df)

    # Bucket patterns by prefix so that each text only checks the buckets whose prefix it contains.
    patterns_by_prefix = defaultdict(list)
    for row in pattern_rows:
        patterns_by_prefix[row.needle[:_BUCKET_PREFIX_LENGTH]].append(row.asDict())
    buckets_json = json.dumps(
        [
            {"label": prefix, "entries": entries}
            for prefix, entries in patterns_by_prefix.items()
        ]
    )
    buckets_schema = f"ARRAY<STRUCT<label: STRING, entries: ARRAY<{patterns_df.schema.simpleString()}>>>"
    candidates_expr = f"filter(from_json({literal(buckets_json)}, {literal(buckets_schema)}), shelf -> contains(own, shelf.label))"
    # The outer lambda evaluates the text once, and explode keeps downstream filters from re-evaluating the search.
    matches_expr = f"transform(array({text_expr}), own -> filter(flatten({candidates_expr}.entries), e -> contains(own, e.needle)))"
    return df.selectExpr("*", f"explode({matches_expr}) AS found")


def _match_by_prefix_join(
    df: DataFrame, text_expr: Sql, patterns_df: DataFrame
) -> DataFrame:
    """Find candidate matches by joining text n-grams to pattern prefixes, then check the full pattern."""
    df = with_columns(df, _text=text_expr)
    # Patterns can be shorter than the join prefix, so generate all shorter n-grams too. An empty pattern matches every
    # text, so it is replicated across salted join keys to avoid skew. Those keys are too long to collide with a prefix.
    ngrams_expr = f"""flatten(transform(
        sequence(1, {_JOIN_PREFIX_LENGTH}),
        size -> transform(sequence(1, array_size(characters)), start -> array_join(slice(characters, start, size), ''))
    ))"""
    salt_prefix = literal("*" * _JOIN_PREFIX_LENGTH)
    texts_df = with_columns_no_pushdown(
        df.select("_text").distinct(),
        characters="split(_text, '')",
        own=f"concat({salt_prefix}, pmod(xxhash64(_text), {_NUM_SALTS}))",
    )
    probes_df = texts_df.selectExpr(
        "_text",
        "own",
        f"explode(array_append(array_distinct({ngrams_expr}), own)) AS anchor",
    )
    salted_keys_expr = (
        f"transform(sequence(0, {_NUM_SALTS - 1}), salt -> concat({salt_prefix}, salt))"
    )
    join_key_expr = f"explode(IF(needle = '', {salted_keys_expr}, array(left(needle, {_JOIN_PREFIX_LENGTH})))) AS anchor"
    # Every text retains the row for its salted key. This keeps the join outer, so only the patterns can be broadcast.
    is_match = "contains(_text, entry.needle)"
    candidates_df = lookup_join(
        probes_df,
        patterns_df.selectExpr("struct(*) AS entry", join_key_expr),
        ["anchor"],
    )
    matches_by_text = candidates_df.filter(f"{is_match} OR anchor = own").groupBy(
        "_text"
    )
    matches_by_text = matches_by_text.agg(
        *named_columns(found=f"collect_list(entry) FILTER (WHERE {is_match})")
    )
    return lookup_join(df, matches_by_text, ["_text"]).drop("_text")

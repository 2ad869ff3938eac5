"""Join helpers for potentially skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payladder.functions.expressions import Sql, all_not_null, literal

_MAX_RANGES = 64
_KEYS_PER_CLUSTER = 8


class KeyDistribution(NamedTuple):
    """A batch's key range predicate (``ranges``), whether its keys are ``clustered``, and its row count (``rows``)."""

    ranges: Sql
    clustered: bool
    rows: int


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a potentially skewed ``df`` to ``lookup_df``, keeping the join key columns of ``df``.

    No broadcast is forced. Spark broadcasts ``lookup_df`` if it is small, and otherwise splits the
    skewed partitions of ``df`` across tasks. Skew join optimization only applies when the join reads two
    shuffles directly, which is not the case for a plain join to an aggregate on the same key. Joining on
    null-safe equality gives each side its own shuffle.
    """
    if not nulls_match:
        lookup_df = lookup_df.filter(all_not_null(on))
    aliases = {key: f"_lookup_{key}" for key in on}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    return df.join(lookup_df.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def rows_for(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a large ``stored_df`` to a much smaller, cached ``batch_df`` on string ``keys``.

    The batch is evaluated eagerly, so Spark knows its actual size and can broadcast a small batch instead of
    shuffling the table. Its key ranges are pushed down to the scan, which skips most files if IDs increase over time.
    """
    return lookup_join(
        stored_df.filter(key_range_predicate(batch_df, keys[0])),
        batch_df.select(*keys),
        keys,
        "semi",
    )


def key_range_predicate(batch_df: DataFrame, key: str) -> Sql:
    """Build a predicate of a few ranges that cover every value of the string column ``key`` in ``batch_df``.

    An old outlier key gets its own narrow range instead of widening a single range to the entire history.
    """
    return get_key_distribution(batch_df, key).ranges


def get_key_distribution(batch_df: DataFrame, key: str) -> KeyDistribution:
    """Compute the key range predicate, the row count and whether keys are clustered (sequential rather than random)."""
    *overall_range, row_count = batch_df.selectExpr(
        f"min({key})", f"max({key})", "count(*)"
    ).first()
    # A contiguous sequence of row_count numbered keys has at most two distinct prefixes of this length.
    prefix = F.expr(f"left({key}, char_length({key}) - {len(str(row_count))})")
    prefix_ranges = (
        batch_df.groupBy(prefix.alias("stem"))
        .agg(F.min(key), F.max(key))
        .drop("stem")
        .limit(_MAX_RANGES + 1)
        .collect()
    )
    ranges = prefix_ranges if 0 < len(prefix_ranges) <= _MAX_RANGES else [overall_range]
    is_clustered = len(prefix_ranges) <= min(
        _MAX_RANGES, row_count // _KEYS_PER_CLUSTER
    )
    predicates = (
        f"{key} BETWEEN {literal(low)} AND {literal(high)}" for low, high in ranges
    )
    return KeyDistribution(" OR ".join(predicates), is_clustered, row_count)

"""Interval overlap and gap detection without an all-pairs comparison within each group."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payladder.functions.expressions import Sql, named_columns, with_columns
from payladder.relational.joins import lookup_join

_BITS_PER_LEVEL = 4
_TOP_LEVEL = 63 // _BITS_PER_LEVEL


def find_overlapping_pairs(intervals_df: DataFrame, key: str) -> DataFrame:
    """Return each pair of overlapping intervals per ``key`` once, as ``id_a`` < ``id_b`` and their ``overlap``.

    ``intervals_df`` has a unique ``id`` and half-open integer bounds ``start`` < ``stop``; it is read three times.

    Two intervals overlap if and only if one starts inside the other. Each interval is indexed by the cells
    it covers in a hierarchical grid, at the level whose cell size roughly matches its length. Its start
    then probes every level used by its key. As a result, only nearby intervals are compared, an interval
    of any length produces at most five index rows, and a hot key is spread over as many tasks as it has cells.
    """
    with_level_df = with_columns(
        intervals_df,
        level=f"least({_TOP_LEVEL}, CAST((log2(stop - start) + 2) / {_BITS_PER_LEVEL} AS INT))",
    )
    index_df = with_level_df.selectExpr(
        key,
        "level",
        f"explode(sequence({_bucket_index('start')}, {_bucket_index('stop - 1')})) AS cell",
        "struct(start, id, stop) AS earlier",
    )
    level_masks_df = with_level_df.groupBy(key).agg(
        *named_columns(in_use="bit_or(shiftleft(1, level))")
    )
    probes_df = (
        lookup_join(intervals_df, level_masks_df, [key])
        .selectExpr("*", f"explode(sequence(0, {_TOP_LEVEL})) AS level")
        .filter("bit_get(in_use, level) = 1")
        .selectExpr(
            key,
            "level",
            f"{_bucket_index('start')} AS cell",
            "struct(start, id, stop) AS later",
        )
    )
    # Force a sort-merge join: Spark's size estimates ignore exploded rows, so an automatic broadcast is unsafe.
    candidate_pairs_df = index_df.hint("merge").join(probes_df, [key, "level", "cell"])
    return candidate_pairs_df.filter(
        "earlier < later AND later.start < earlier.stop"
    ).select(
        key,
        *named_columns(
            id_a="least(earlier.id, later.id)",
            id_b="greatest(earlier.id, later.id)",
            overlap="least(earlier.stop, later.stop) - later.start",
        ),
    )


def find_gaps(points_df: DataFrame, key: str) -> DataFrame:
    """Return each range of missing integers (``first_missing`` to ``last_missing``) between ``point`` values per ``key``.

    Points are packed into 64-bit bitmaps, and only those that start or end a consecutive run are
    sorted, so denser data requires less work.
    """
    bitmaps_df = points_df.groupBy(key, *named_columns(word="point >> 6")).agg(
        *named_columns(bits="bit_or(1L << CAST(point & 63 AS INT))")
    )
    start_mask = "bits & ~(bits << 1)"
    end_mask = "bits & ~(bits >>> 1)"
    boundaries_df = (
        bitmaps_df.selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter(f"bit_get(({start_mask}) | ({end_mask}), bit) = 1")
        .select(
            key,
            *named_columns(
                point="word * 64 + bit", begins=f"bit_get({start_mask}, bit) = 1"
            ),
        )
    )
    lagged_df = with_columns(
        boundaries_df, previous=f"lag(point) OVER (PARTITION BY {key} ORDER BY point)"
    )
    gaps_df = lagged_df.filter("begins AND point - previous > 1")
    return gaps_df.select(
        key, *named_columns(first_missing="previous + 1", last_missing="point - 1")
    )


def _bucket_index(position: Sql) -> Sql:
    return f"shiftright({position}, level * {_BITS_PER_LEVEL})"

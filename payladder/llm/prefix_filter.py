"""Prefix filtering to split skewed buckets of sets by their rarest elements without losing similar pairs.

Sort the elements of a bucket by ascending frequency within it. If two sets must share k elements, the first shared
element cannot be among the last k - 1 of either set. Each set therefore only needs to be assigned to the sub-buckets
of its prefix elements (Chaudhuri et al., ICDE 2006). Paragraphs generated from one template are then compared only
when a substituted value matches, and a bucket that is still skewed is split again by a second value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from payladder.functions.expressions import named_columns, with_columns
from payladder.llm.corpus import write_checkpoint
from payladder.relational.grouping import union_by_name
from payladder.relational.joins import lookup_join

_ENTRY_COLUMNS = ("bucket", "member", "probing", "needed")
# Counting a member's elements shuffles about as much data as replicating it to this many tiles.
_SKEW_THRESHOLD_CHUNKS = 8


def split_skewed_buckets(
    entries: DataFrame, sets: DataFrame, chunk_size: int
) -> DataFrame:
    """Split ``entries`` into sub-buckets wherever that is cheaper than comparing them in tiles of ``chunk_size``.

    Each entry has a ``bucket``, a ``member``, a ``probing`` flag, and ``needed``, the minimum overlap required for
    a match. ``sets`` holds each member's ``elements``. Two members with that overlap, at least one of which is
    probing, still share a bucket after the split.
    """
    cost_aggs = named_columns(
        probes="count_if(probing)",
        seats=f"count(*) * ceil(count_if(probing) / {chunk_size:d})",
    )
    entries = entries.select(*_ENTRY_COLUMNS)
    finalized = []
    element_groups = None
    max_probes = _SKEW_THRESHOLD_CHUNKS * chunk_size
    while not (
        skewed_buckets := write_checkpoint(
            entries.groupBy("bucket").agg(*cost_aggs).filter(f"probes > {max_probes:d}")
        )
    ).isEmpty():
        skewed_entries = lookup_join(
            entries, skewed_buckets.select("bucket"), ["bucket"], "semi"
        )
        if element_groups is None:
            element_groups = write_checkpoint(
                _group_cooccurring_elements(
                    sets.join(skewed_entries.select("member").distinct(), "member")
                )
            )
            max_probes = chunk_size
        prefixes = write_checkpoint(
            _select_prefixes(skewed_entries.join(element_groups, "member"))
        )
        sub_buckets = write_checkpoint(
            prefixes.groupBy("bucket", "trait").agg(*cost_aggs).filter("seats > 1")
        )
        savings = union_by_name(
            [skewed_buckets, with_columns(sub_buckets, seats="-seats")]
        ).groupBy("bucket")
        buckets_to_split = write_checkpoint(
            savings.agg(*named_columns(saved="sum(seats)"))
            .filter("saved > 0")
            .select("bucket")
        )

        finalized.append(lookup_join(entries, buckets_to_split, ["bucket"], "anti"))
        sub_bucket_keys = lookup_join(
            sub_buckets, buckets_to_split, ["bucket"], "semi"
        ).select("bucket", "trait")
        rebucketed = with_columns(
            lookup_join(prefixes, sub_bucket_keys, ["bucket", "trait"], "semi"),
            bucket="xxhash64(bucket, trait)",
        )
        entries = write_checkpoint(rebucketed.select(*_ENTRY_COLUMNS))
    return union_by_name([*finalized, entries])


def _group_cooccurring_elements(sets: DataFrame) -> DataFrame:
    """Merge elements that always co-occur, such as the shingles around one word, into one ``trait`` with a ``weight``."""
    member_elements = sets.selectExpr("member", "explode(elements) AS element")
    element_stats = member_elements.groupBy("element").agg(
        *named_columns(trait="bit_xor(xxhash64(member))", holders="count(*)")
    )
    shared_elements = lookup_join(
        member_elements,
        element_stats.filter("holders > 1").drop("holders"),
        ["element"],
        "inner",
    )
    return shared_elements.groupBy("member", "trait").agg(
        *named_columns(weight="count(*)")
    )


def _select_prefixes(entry_groups: DataFrame) -> DataFrame:
    """Return each entry's prefix: the element groups (``trait``) that could be the rarest one it shares with a match."""
    frequencies = entry_groups.groupBy("bucket", "trait").agg(
        *named_columns(frequency="count(*)")
    )
    suffix_weight = (
        "sum(weight) OVER (PARTITION BY bucket, member ORDER BY frequency DESC, trait)"
    )
    ranked = with_columns(
        lookup_join(entry_groups, frequencies, ["bucket", "trait"], "inner"),
        at_most=suffix_weight,
    )
    return ranked.filter("at_most >= needed").select(*_ENTRY_COLUMNS, "trait")

"""Running totals over records that a later version can update or retract.

Streaming aggregations do not support retractions, so a ledger provides them: when a record is superseded, its old
version is posted again with the opposite sign, and any total can be updated by summing the postings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from payladder.periods import get_distinct_periods
from payladder.relational.grouping import first_per_group
from payladder.relational.joins import rows_for
from payladder.sources import Table
from payladder.sources.batches import BatchLog
from payladder.sources.scratch import cached

LANDING_ORDER = "struct(fetched_at, page_id, position)"


def post_batch(
    versions: DataFrame,
    batch_id: int,
    state_dir: str,
    totals: Table,
    update_totals: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Write a batch of record versions to the ledger, and apply the deltas to the affected periods of ``totals``.

    Each version has an ``id``, a ``landed`` order, a ``counts`` flag and a period. The latest by ``landed`` wins,
    regardless of its batch. ``update_totals`` takes existing rows of ``totals`` and the new postings where
    ``counts`` is true, each with a ``sign`` of 1 or -1, and returns the updated rows of ``totals``.

    Earlier postings are never re-aggregated, and are scanned only within the batch's id ranges. Over time they
    are compacted into a few sorted runs that keep only the latest version of each id.
    """
    last_batch_id = totals.notes().get("batch")
    if last_batch_id == batch_id:
        return

    signed = versions.filter("id IS NOT NULL").selectExpr("*", "1 AS sign")
    ledger = BatchLog(totals.spark, f"{state_dir}/ledger", signed.schema)
    if batch_id == 0:
        postings = ledger.write(_latest(signed), batch_id)
    else:
        previous_postings = ledger.merged_before(batch_id, "id", _get_active_postings)
        with cached(_latest(signed)) as incoming:
            active_postings = _get_active_postings(
                rows_for(previous_postings, incoming, ["id"])
            )
            postings = ledger.write(
                _build_postings(incoming, active_postings).sortWithinPartitions("id"),
                batch_id,
            )

    deltas = postings.filter("counts")
    with totals.change(f"stream batch {batch_id}") as table:
        if last_batch_id is None:
            table.replace_periods(update_totals(table.no_rows(), deltas))
        elif affected_periods := get_distinct_periods(deltas):
            table.replace_periods(
                update_totals(table.read(affected_periods), deltas), affected_periods
            )
        table.note(batch=batch_id)


def _latest(versions: DataFrame) -> DataFrame:
    return first_per_group(versions, ["id"], "landed DESC")


def _get_active_postings(postings: DataFrame) -> DataFrame:
    return _latest(postings.filter("sign = 1"))


def _build_postings(incoming: DataFrame, active_postings: DataFrame) -> DataFrame:
    reversals = active_postings.selectExpr(
        "id", "struct(* EXCEPT (sign), -1 AS sign) AS reversal"
    )
    joined = incoming.selectExpr("id", "struct(*) AS entry").join(
        reversals, "id", "left"
    )
    newer = joined.filter("reversal IS NULL OR entry.landed > reversal.landed")
    return newer.selectExpr(
        "inline(IF(reversal IS NULL, array(entry), array(entry, reversal)))"
    )

"""Remove exact duplicate rows from tables without uniqueness constraints, and restate the affected bonuses."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import functions as F

from payladder.jobs.calculation import restate_bonuses
from payladder.jobs.parallel import run_in_parallel
from payladder.periods import PERIOD_KEYS, Period, get_distinct_periods
from payladder.sources import Table, Warehouse
from payladder.sources.schemas import INPUT_TABLES, TableSpec


class DeduplicationReport(NamedTuple):
    """The number of rows dropped per table, and the periods that were restated."""

    dropped: dict[str, int]
    restated: list[Period]


def deduplicate_tables(
    warehouse: Warehouse,
    specs: Iterable[TableSpec] = INPUT_TABLES,
    run_time: datetime | None = None,
) -> DeduplicationReport:
    """Deduplicate rows on all columns, including nulls and added columns, then restate the bonuses.

    Only periods that contain duplicates are rewritten. All tables and the results are committed atomically in one
    version, and the duplicates remain readable in the previous version. The operation is idempotent.
    """
    with warehouse.change("drop repeated rows") as txn:
        dropped = run_in_parallel(
            txn.spark,
            {spec.name: partial(_deduplicate_table, txn.table(spec)) for spec in specs},
        )
        return DeduplicationReport(
            {name: count for name, count in dropped.items() if count},
            restate_bonuses(txn, run_time),
        )


def _deduplicate_table(table: Table) -> int:
    df = table.read_widened()
    partition_cols = PERIOD_KEYS if table.spec.by_period else ()
    # Detection shuffles only one hash per row. Full rows are compared only in periods that have a duplicate hash.
    hashes_df = df.select(
        *partition_cols, F.expr("unhex(md5(to_json(struct(*)))) AS digest")
    )
    duplicates_df = hashes_df.groupBy(*hashes_df.columns).count().filter("count > 1")
    if table.spec.by_period:
        if not (periods := get_distinct_periods(duplicates_df)):
            return 0
        df = table.read_widened(periods)
        return df.count() - table.replace_periods(df.distinct()).count()
    if duplicates_df.isEmpty():
        return 0
    metadata = table.notes()
    deduplicated_df = table.replace(df.distinct())
    table.note(**metadata)
    return df.count() - deduplicated_df.count()

"""Time travel over warehouse versions: read, diff and reconcile them, and roll back a bad load."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame

from payladder.functions.exact import (
    CENTS_PER_DOLLAR,
    MS_PER_HOUR,
    from_units,
    to_wide_decimal,
)
from payladder.functions.expressions import literal, named_columns
from payladder.operators.measures import AMOUNT_CENTS, LOGGED_MS
from payladder.periods import PERIOD_KEYS
from payladder.relational.grouping import union_by_name
from payladder.sources import Table, Warehouse
from payladder.sources.schemas import DEALS, HOURS, SURVEYS, TableSpec

# Per fact table: the measure to sum, in integer units, and the divisor that converts it to the reported unit.
_CONTROL_TOTALS = {
    DEALS: (AMOUNT_CENTS, CENTS_PER_DOLLAR),
    HOURS: (LOGGED_MS, MS_PER_HOUR),
    SURVEYS: (to_wide_decimal("satisfaction_stars"), 1),
}


def read_as_of(
    warehouse: Warehouse, spec: TableSpec, version: int | None = None
) -> DataFrame:
    """Read a table with all the columns and rows it had at ``version`` (default: latest)."""
    return _stored(warehouse, spec, version).read_widened()


def diff_table_versions(
    warehouse: Warehouse, spec: TableSpec, since: int, until: int | None = None
) -> DataFrame:
    """Return the net row changes in a table between versions ``since`` and ``until`` (default: latest).

    ``change`` is the number of copies added or removed, so an update appears as the old row with -1 and the new row
    with 1. Rows are compared on their declared columns using null-safe equality. Files common to both versions are
    not read.
    """
    return (
        _stored(warehouse, spec, until)
        .turnover(warehouse.as_of(since).table(spec))
        .net()
    )


def restore_table(warehouse: Warehouse, spec: TableSpec, version: int) -> int:
    """Restore one table to ``version`` in a new commit, leaving other tables unchanged, and return the new version.

    Nothing is committed if the table is already in that state. Its ingestion state is rolled back too, so the next
    load reprocesses everything ingested since, and results calculated from the table are reported as stale.
    """
    warehouse.table(spec).restore(version)
    return warehouse.version


def compute_control_totals(
    warehouse: Warehouse, versions: Iterable[int] | None = None
) -> DataFrame:
    """Return row counts and exact totals of deals, hours and ratings per period for ``versions`` (default: all).

    Useful for spotting which load dropped or duplicated data. A table state shared by several versions is read once.
    """
    version_numbers = range(warehouse.version + 1) if versions is None else versions
    tables_by_state = defaultdict(dict)
    for version in version_numbers:
        for table in map(warehouse.as_of(version).table, _CONTROL_TOTALS):
            tables_by_state[table.spec, table.fingerprint()][version] = table
    if not tables_by_state:
        raise ValueError(f"There is no version of {warehouse.location} to total")

    totals = []
    for (spec, _), tables_by_version in tables_by_state.items():
        measure, divisor = _CONTROL_TOTALS[spec]
        aggregates = named_columns(
            row_count="count(*)",
            total=from_units(f"coalesce(sum({measure}), 0)", divisor),
        )
        version_expr = f"explode(array({', '.join(f'{version:d}L' for version in tables_by_version)})) AS version"
        period_totals_df = (
            tables_by_version[min(tables_by_version)]
            .read_or_empty()
            .groupBy(*PERIOD_KEYS)
            .agg(*aggregates)
        )
        totals.append(
            period_totals_df.selectExpr(
                version_expr, f"{literal(spec.name)} AS table_name", "*"
            )
        )
    return union_by_name(totals)


def _stored(warehouse: Warehouse, spec: TableSpec, version: int | None) -> Table:
    table = warehouse.as_of(version).table(spec)
    if not table.is_managed():
        raise ValueError(f"Version {table.snapshot.version} has no table {spec.name}")
    return table

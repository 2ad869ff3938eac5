"""Find the periods affected by changes to the staffing tables (roster and assignments).

Both tables are maintained manually and change weekly, and every period's calculation reads all of their rows. Even
so, most changes affect few periods: an end date matters only in its assignment's period, and a new assignment only
in periods where the consultant logged hours on that project.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException

from payladder.operators.measures import (
    ASSIGNMENT_KEYS,
    eligible_consultants,
    timeline_terms,
)
from payladder.periods import PERIOD_KEYS, Period, as_periods, get_distinct_periods
from payladder.relational.grouping import union_by_name
from payladder.relational.joins import rows_for
from payladder.sources import Warehouse
from payladder.sources.history import digest
from payladder.sources.schemas import ASSIGNMENTS, ROSTER
from payladder.sources.scratch import counted
from payladder.sources.table import ChangeSet

_STAFFING_TABLES = (ROSTER, ASSIGNMENTS)


class StaffingSnapshot(NamedTuple):
    """A fingerprint of the staffing tables and the base version of the job that read them. Defaults mean unknown."""

    fingerprint: str = ""
    version: int = -1

    @classmethod
    def of(cls, warehouse: Warehouse) -> StaffingSnapshot:
        return cls(
            digest(*(warehouse.table(spec).fingerprint() for spec in _STAFFING_TABLES)),
            warehouse.version,
        )


def find_periods_affected_by_staffing(
    warehouse: Warehouse, periods: list[Period], since: StaffingSnapshot
) -> list[Period]:
    """Return the subset of ``periods`` whose results may be affected by staffing changes after the ``since`` snapshot.

    Only changed files are compared. Hours are read only if a consultant joined or left a project, and then only two
    columns are scanned. If the earlier snapshot is no longer readable, all ``periods`` are returned.
    """
    if (change_sets := _get_staffing_changes(warehouse, since)) is None:
        return periods
    roster_changes, assignment_changes = change_sets
    if not roster_changes.net(eligible_consultants).isEmpty():
        return periods

    affected_dfs = [assignment_changes.net(timeline_terms)]
    with counted(assignment_changes.net(lambda df: df.select(*ASSIGNMENT_KEYS))) as (
        changed_keys_df,
        count,
    ):
        if count:
            timesheets = warehouse.pay_inputs(
                as_periods(warehouse.spark, periods)
            ).timesheets
            affected_dfs.append(rows_for(timesheets, changed_keys_df, ASSIGNMENT_KEYS))
        affected_periods = set(
            get_distinct_periods(
                union_by_name(df.select(*PERIOD_KEYS) for df in affected_dfs)
            )
        )
    return [period for period in periods if period in affected_periods]


def _get_staffing_changes(
    warehouse: Warehouse, since: StaffingSnapshot
) -> list[ChangeSet] | None:
    # Also check the next version: a job that modified the staffing tables commits them at its base version + 1.
    for version in range(
        max(since.version, 0), min(since.version + 1, warehouse.version) + 1
    ):
        baseline = warehouse.as_of(version)
        if StaffingSnapshot.of(baseline).fingerprint == since.fingerprint:
            try:
                return [
                    warehouse.table(spec).turnover(baseline.table(spec))
                    for spec in _STAFFING_TABLES
                ]
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
    return None

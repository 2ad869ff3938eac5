"""Accept mappings missing from the lookup tables, and repair the hours that were loaded as unknown without them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from payladder.functions.expressions import with_columns
from payladder.jobs.calculation import restate_bonuses
from payladder.jobs.intake import FeedIngestion
from payladder.jobs.lookups import Lookups
from payladder.jobs.merges import REFRESH, UPSERT, get_effective_entries
from payladder.operators import repairs
from payladder.operators.repairs import Fixes
from payladder.periods import get_distinct_periods
from payladder.sources import BatchRefused, Landing, Table, Warehouse
from payladder.sources.schemas import (
    ACCEPTED_IDENTITIES,
    ACCEPTED_TASKS,
    HOURS,
    IDENTITIES,
    PROJECT_RULES,
    RESULTS,
    TIME_PAGES,
)
from payladder.sources.scratch import cached, materialize


def suggest_mapping_fixes(landing: Landing, warehouse: Warehouse) -> Fixes:
    """Suggest mapping fixes for the loaded time entries, to review before applying. Accepted fixes are excluded."""
    snapshot = warehouse.as_of()
    lookups = Lookups(landing, snapshot)
    identity_fixes, task_fixes = repairs.suggest_fixes(
        _read_source_entries(snapshot),
        lookups.read(IDENTITIES),
        lookups.read(PROJECT_RULES),
    )
    return Fixes(
        identity_fixes,
        task_fixes.join(
            snapshot.table(ACCEPTED_TASKS).read_or_empty(), "task_name", "anti"
        ),
    )


def apply_mapping_fixes(
    warehouse: Warehouse, fixes: Fixes, run_time: datetime | None = None
) -> DataFrame:
    """Store ``fixes`` for future loads, repair the affected hours rows, and restate their periods.

    Runs in one transaction and is idempotent. No feed is parsed, and only files containing a repaired row are
    rewritten. Only unknown values in rows from the time tracker are updated. Mappings containing a null are ignored,
    and the whole batch is rejected if any key would map to more than one value.

    Returns a summary of the repairs per consultant and period, with the stored bonus before and after.
    """
    with warehouse.change("apply mapping fixes") as txn:
        hours_table = txn.table(HOURS)
        results_table = txn.table(RESULTS)
        accepted_fixes = Fixes(
            _append_new_mappings(txn.table(ACCEPTED_IDENTITIES), fixes.identities),
            _append_new_mappings(
                txn.table(ACCEPTED_TASKS),
                with_columns(fixes.tasks, task_name="lower(task_name)"),
            ),
        )
        with cached(
            repairs.build_corrections(_read_source_entries(txn), accepted_fixes)
        ) as corrections:
            matched_rows = repairs.apply_corrections(
                hours_table.rows_for(corrections, ["report_id"]), corrections
            )
            changed_rows = materialize(matched_rows.filter("by_identity OR by_project"))

            def repair_rows(existing: DataFrame) -> DataFrame:
                return repairs.apply_corrections(existing, corrections).drop(
                    "by_identity", "by_project"
                )

            if periods := get_distinct_periods(changed_rows):
                hours_table.revise(changed_rows, ["report_id"], repair_rows)

        previous_results = results_table.read_or_empty(periods)
        restate_bonuses(txn, run_time, among=periods)
        return repairs.summarize_repair_impact(
            changed_rows, previous_results, results_table.read_or_empty(periods)
        )


def _append_new_mappings(table: Table, mappings: DataFrame) -> DataFrame:
    """Append the ``mappings`` that are not stored yet to a two-column key-value table, and return all of its rows."""
    key_col, value_col = table.spec.schema.names
    existing = table.read_or_empty()
    with cached(
        table.conform(mappings).select(key_col, value_col).dropna().subtract(existing)
    ) as new_mappings:
        if (
            conflict := new_mappings.union(existing)
            .groupBy(key_col)
            .count()
            .filter("count > 1")
            .first()
        ):
            raise BatchRefused(
                f"{table.spec.name}: {conflict[key_col]!r} would have more than one {value_col}"
            )
        table.append(new_mappings)
    return table.read()


def _read_source_entries(warehouse: Warehouse) -> DataFrame:
    """Read the staged time entries that the hours table was derived from."""
    ingestion = FeedIngestion(warehouse, TIME_PAGES)
    if not ingestion.table.exists():
        raise ValueError(
            "The warehouse has taken in no time entries yet: load them first"
        )
    return get_effective_entries(
        REFRESH if REFRESH in warehouse.table(HOURS).notes() else UPSERT, ingestion
    )

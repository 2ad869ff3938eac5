"""Backfill unknown consultant and project IDs in timesheets using accepted mappings."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from payladder.functions.exact import double, to_hours, to_money_decimal
from payladder.functions.expressions import literal, named_columns, with_columns
from payladder.operators import matching
from payladder.operators.measures import CONSULTANT_PERIOD_KEYS, LOGGED_MS
from payladder.operators.time_entries import REPORT_ID
from payladder.periods import PERIOD_KEYS
from payladder.relational.grouping import sum_by_key
from payladder.relational.joins import lookup_join


class Fixes(NamedTuple):
    """Exact-match lookup tables from ``source_key`` to ``consultant_id`` and from ``task_name`` to ``project_id``."""

    identities: DataFrame
    tasks: DataFrame


def suggest_fixes(entries: DataFrame, identities: DataFrame, rules: DataFrame) -> Fixes:
    """Suggest consultants for unmapped emails and projects for misspelled task names in ``entries``."""
    unmapped = matching.unmapped_identities(
        entries.selectExpr("'time' AS feed", "email AS source_key"), identities
    )
    identity_fixes = unmapped.selectExpr(
        "source_key", "suggested_consultant_id AS consultant_id"
    ).dropna()
    return Fixes(
        identity_fixes,
        matching.suggest_project_rules(entries, rules).select(
            "task_name", "project_id"
        ),
    )


def build_corrections(entries: DataFrame, fixes: Fixes) -> DataFrame:
    """Return the ``report_id`` of each entry that matches a fix, with its ``new_consultant``, ``new_project`` or both."""
    consultant_lookup = fixes.identities.selectExpr(
        "source_key AS email", "consultant_id AS new_consultant"
    )
    project_lookup = fixes.tasks.selectExpr("task_name", "project_id AS new_project")
    entry_keys = entries.select(
        "email", *named_columns(report_id=REPORT_ID, task_name="lower(task_name)")
    )
    joined = lookup_join(
        lookup_join(entry_keys, consultant_lookup, ["email"]),
        project_lookup,
        ["task_name"],
    ).drop("email", "task_name")
    return joined.filter("new_consultant IS NOT NULL OR new_project IS NOT NULL")


def apply_corrections(timesheets: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return all rows with corrections applied to unknown IDs. ``by_identity`` and ``by_project`` flag the corrected values."""
    flagged = with_columns(
        lookup_join(timesheets, corrections, ["report_id"]),
        by_identity=f"consultant_id <=> {literal(matching.UNKNOWN_CONSULTANT)} AND new_consultant IS NOT NULL",
        by_project=f"project_id <=> {literal(matching.UNKNOWN_PROJECT)} AND new_project IS NOT NULL",
    )
    return with_columns(
        flagged,
        consultant_id="IF(by_identity, new_consultant, consultant_id)",
        project_id="IF(by_project, new_project, project_id)",
    ).drop("new_consultant", "new_project")


def summarize_repair_impact(
    repaired_rows: DataFrame, results_before: DataFrame, results_after: DataFrame
) -> DataFrame:
    """Summarize repaired row counts, repaired hours and the bonus before and after for each affected consultant and period."""
    repair_metrics = named_columns(
        identity_rows="INT(by_identity)",
        project_rows="INT(by_project)",
        repaired_ms=LOGGED_MS,
    )
    totals = sum_by_key(
        CONSULTANT_PERIOD_KEYS,
        repaired_rows.filter("by_identity OR by_project").select(
            *CONSULTANT_PERIOD_KEYS, *repair_metrics
        ),
        results_before.select(
            *CONSULTANT_PERIOD_KEYS,
            *named_columns(before=to_money_decimal("total_bonus")),
        ),
        results_after.select(
            *CONSULTANT_PERIOD_KEYS,
            *named_columns(after=to_money_decimal("total_bonus")),
        ),
    )
    output_columns = named_columns(
        repaired_hours=to_hours("repaired_ms"),
        bonus_before=double("before"),
        bonus_after=double("after"),
    )
    affected_totals = totals.filter("identity_rows IS NOT NULL")
    return affected_totals.select(
        "consultant_id", *PERIOD_KEYS, "identity_rows", "project_rows", *output_columns
    )

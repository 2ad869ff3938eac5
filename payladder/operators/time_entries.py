"""Transform raw time entries into hours table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payladder.functions.dates import date_in_zone, period_columns, week_columns
from payladder.functions.exact import to_hours
from payladder.functions.expressions import (
    first_matching_label,
    literal,
    named_columns,
    with_columns,
)
from payladder.operators.matching import (
    TIME_FEED,
    map_exact_task_names,
    match_project,
    resolve_consultant,
)
from payladder.relational.intervals import find_overlapping_pairs
from payladder.relational.joins import lookup_join
from payladder.sources.documents import get_latest_records
from payladder.sources.schemas import HOURS
from payladder.sources.scratch import materialize

# Identifies hours table rows that were loaded from the time tracker.
REPORT_ID_PREFIX = "CLK_"
REPORT_ID = f"concat({literal(REPORT_ID_PREFIX)}, entry_id)"


def validate_entries(records: DataFrame) -> DataFrame:
    """Set a rejection ``reason`` on entries that cannot be loaded. Negative durations are valid corrections."""
    rejection_reason = first_matching_label(
        missing_id="entry_id IS NULL",
        bad_time="duration_ms IS NULL",
        bad_start="started_at IS NULL",
        missing_user="NOT has_user",
        missing_task="NOT has_task",
    )
    return with_columns(records, reason=f"coalesce(reason, {rejection_reason})").drop(
        "has_user", "has_task"
    )


def get_latest_valid_entries(validated_entries: DataFrame) -> DataFrame:
    """Return the latest record for each entry, dropping entries whose latest record is invalid."""
    return get_latest_records(validated_entries, "entry_id").filter("reason IS NULL")


def with_calendar_columns(
    df: DataFrame, timestamp_col: str, zone: str = "UTC"
) -> DataFrame:
    """Add the week and period of ``timestamp_col`` in ``zone``. Note that 2024-12-30 is in Q4 2024 but in week 1."""
    dated_df = with_columns(df, _day=date_in_zone(timestamp_col, zone))
    return with_columns(
        dated_df, **week_columns("_day"), **period_columns("_day")
    ).drop("_day")


def normalize_time_entries(
    entries: DataFrame,
    identities: DataFrame,
    rules: DataFrame,
    zone: str = "UTC",
    tasks: DataFrame | None = None,
) -> DataFrame:
    """Return one hours table row per valid entry, with ``description`` appended if the input has that column.

    ``tasks`` maps exact task names to projects, as a fallback when no rule matches.
    """
    extra_cols = ["description"] if "description" in entries.columns else []
    mapped = resolve_consultant(
        match_project(entries, "task_name", rules, TIME_FEED), "email", identities
    )
    return with_columns(
        with_calendar_columns(
            mapped if tasks is None else map_exact_task_names(mapped, tasks),
            "started_at",
            zone,
        ),
        report_id=REPORT_ID,
        logged_hours=to_hours("duration_ms"),
    ).select(*HOURS.schema.names, *extra_cols)


def overlapping_time_entries(records: DataFrame, identities: DataFrame) -> DataFrame:
    """Find pairs of current entries that overlap in time for the same consultant, across all of their emails."""
    timed_entries = get_latest_records(records, "entry_id").filter(
        "started_at IS NOT NULL AND duration_ms > 0"
    )
    # Use an outer join so that Spark never broadcasts the feed, whose size estimate is unreliable.
    intervals = lookup_join(
        timed_entries, identities.withColumnRenamed("source_key", "email"), ["email"]
    ).select(
        "consultant_id",
        *named_columns(
            id="entry_id",
            start="unix_millis(started_at)",
            stop="unix_millis(started_at) + duration_ms",
        ),
    )
    pairs = find_overlapping_pairs(
        materialize(intervals).filter("consultant_id IS NOT NULL"), "consultant_id"
    )
    return pairs.withColumnsRenamed(
        {"id_a": "entry_id_a", "id_b": "entry_id_b", "overlap": "overlap_ms"}
    )

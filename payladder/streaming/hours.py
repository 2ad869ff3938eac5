"""Streaming views of logged time: the hours table, weekly totals, and statement-of-work alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from payladder.functions.dates import date_in_zone, monday, period_columns
from payladder.functions.exact import to_hours
from payladder.functions.expressions import all_not_null, named_columns, with_columns
from payladder.jobs.loads import append_new_hours
from payladder.jobs.lookups import Lookups
from payladder.operators.matching import resolve_consultant
from payladder.operators.measures import ASSIGNMENT_KEYS, LOGGED_MS, SOW_MS
from payladder.operators.time_entries import validate_entries
from payladder.periods import PERIOD_KEYS
from payladder.relational.grouping import first_per_group, sum_by_key
from payladder.relational.joins import rows_for
from payladder.sources import Landing, Warehouse
from payladder.sources.documents import nullify_raw_unless_rejected
from payladder.sources.schemas import (
    ASSIGNMENTS,
    DATE,
    HOURS,
    IDENTITIES,
    INTEGER,
    NUMBER,
    TEXT,
    TIME_PAGES,
    TableSpec,
    columns,
)
from payladder.sources.scratch import cached
from payladder.sources.time_tracker import parse_time_entries
from payladder.streaming.ledger import LANDING_ORDER, post_batch
from payladder.streaming.runner import (
    CATCH_UP,
    Schedule,
    start,
    get_state_dir,
    with_session_config,
)

# Partitioned by the period of each week's Monday.
WEEKLY_HOURS = TableSpec(
    "live_weekly_hours",
    columns(
        consultant_id=TEXT,
        week_start_date=DATE,
        entry_count=INTEGER,
        logged_hours=NUMBER,
        year=INTEGER,
        quarter=INTEGER,
    ),
    by_period=True,
)

# Partitioned by the period in which each project-consultant pair was first assigned, to avoid rewriting old data.
SOW_ALERTS = TableSpec(
    "live_sow_alerts",
    columns(
        project_id=TEXT,
        consultant_id=TEXT,
        assigned_sow_hours=NUMBER,
        hours_logged=NUMBER,
        hours_over=NUMBER,
        year=INTEGER,
        quarter=INTEGER,
    ),
    by_period=True,
)

# Use RocksDB because state for every project-consultant pair that ever logged time would outgrow the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_time_entries(
    landing: Landing, warehouse: Warehouse, schedule: Schedule = CATCH_UP
) -> StreamingQuery:
    """Append the first valid record of each entry to the hours table. Edits are left to the upsert job.

    Entries are deduplicated against the table and its id index, so duplicates are dropped however late they arrive,
    and this job can alternate with the batch loads. A batch's hours and rejects are committed as one version. Files
    are processed in modification-time order, which must match the order in which their pages were fetched.
    """

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        validated = nullify_raw_unless_rejected(
            validate_entries(parse_time_entries(pages))
        )
        with cached(validated) as records, warehouse.change(
            f"stream batch {batch_id}"
        ) as txn:
            txn.quarantine(TIME_PAGES, records, keep_earlier=True)
            deduplicated = first_per_group(
                records.filter("reason IS NULL"),
                ["entry_id"],
                "fetched_at, page_id, position",
            )
            append_new_hours(
                txn.table(HOURS), Lookups(landing, txn).hours_rows(deduplicated)
            )

    pages = landing.stream(TIME_PAGES, schedule.files_per_batch)
    return start(
        pages, process_batch, get_state_dir(warehouse, "time_entries"), schedule
    )


def stream_weekly_hours(
    landing: Landing, warehouse: Warehouse, schedule: Schedule = CATCH_UP
) -> StreamingQuery:
    """Maintain each consultant's weekly totals. An edit retracts the previous version from whichever total had it."""
    state_dir = get_state_dir(warehouse, "weekly_hours")

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        identities = Lookups(landing, warehouse).read(IDENTITIES)
        entries = resolve_consultant(
            validate_entries(parse_time_entries(pages)), "email", identities
        )
        versions = with_columns(
            entries, week_start_date=monday(date_in_zone("started_at"))
        ).select(
            *named_columns(
                id="entry_id",
                landed=LANDING_ORDER,
                counts="reason IS NULL",
                **period_columns("week_start_date"),
            ),
            "consultant_id",
            "week_start_date",
            "duration_ms",
        )
        post_batch(
            versions,
            batch_id,
            state_dir,
            warehouse.table(WEEKLY_HOURS),
            _update_weekly_totals,
        )

    return start(
        landing.stream(TIME_PAGES, schedule.files_per_batch),
        process_batch,
        state_dir,
        schedule,
    )


def stream_sow_alerts(
    landing: Landing, warehouse: Warehouse, schedule: Schedule = CATCH_UP
) -> StreamingQuery:
    """Maintain alerts for assignments that exceed their statement of work, as hours rows arrive.

    Rows arrive in new files with the hours table's schema, and a correction is a row with negative hours.
    Each batch inserts, updates or deletes the alerts of the project-consultant pairs whose totals it changed.
    """

    def process_batch(updated_totals: DataFrame, _: int) -> None:
        with cached(updated_totals):
            assignments = rows_for(
                warehouse.read(ASSIGNMENTS), updated_totals, ASSIGNMENT_KEYS
            )
            with cached(_join_sow_limits(updated_totals, assignments)) as sow_usage:
                warehouse.table(SOW_ALERTS).merge(
                    sow_usage, ASSIGNMENT_KEYS, keep="hours_over > 0"
                )

    totals = (
        with_session_config(landing, _ROCKSDB_STATE_CONFIG)
        .stream(HOURS, schedule.files_per_batch)
        .filter(all_not_null(ASSIGNMENT_KEYS))
        .groupBy(*ASSIGNMENT_KEYS)
        .agg(*named_columns(logged_ms=f"sum(coalesce({LOGGED_MS}, 0))"))
    )
    return start(
        totals,
        process_batch,
        get_state_dir(warehouse, "sow_alerts"),
        schedule,
        "update",
    )


def _join_sow_limits(totals: DataFrame, assignments: DataFrame) -> DataFrame:
    first_period_exprs = {
        key: f"min_by({key}, 4 * year + quarter)" for key in PERIOD_KEYS
    }
    limits = assignments.groupBy(*ASSIGNMENT_KEYS).agg(
        *named_columns(sow_ms=f"max({SOW_MS})", **first_period_exprs)
    )
    output_cols = named_columns(
        assigned_sow_hours=to_hours("sow_ms"),
        hours_logged=to_hours("logged_ms"),
        hours_over=to_hours("logged_ms - sow_ms"),
    )
    return limits.join(totals, list(ASSIGNMENT_KEYS), "right").select(
        *ASSIGNMENT_KEYS, *output_cols, *PERIOD_KEYS
    )


def _update_weekly_totals(stored: DataFrame, postings: DataFrame) -> DataFrame:
    group_keys = ("consultant_id", "week_start_date", *PERIOD_KEYS)
    previous_totals = stored.select(
        *group_keys, "entry_count", *named_columns(logged_ms=LOGGED_MS)
    )
    totals = sum_by_key(
        group_keys,
        previous_totals,
        postings.select(
            *group_keys,
            *named_columns(entry_count="sign", logged_ms="sign * duration_ms"),
        ),
    )
    return with_columns(
        totals.filter("entry_count > 0"), logged_hours=to_hours("logged_ms")
    ).drop("logged_ms")

"""Streaming views of the CRM: quarterly booking totals, and won deals joined to their collaborator details."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from payladder.functions.exact import to_cents, to_dollars, double
from payladder.functions.expressions import named_columns
from payladder.operators.deals import IS_WON, parse_deals
from payladder.operators.measures import AMOUNT_CENTS, with_targets
from payladder.operators.payouts import company_booking_bonus
from payladder.periods import PERIOD_KEYS
from payladder.plans import DEFAULT_PLAN, Plan
from payladder.relational.grouping import union_by_name, sum_by_key
from payladder.sources import Landing, Warehouse, crm
from payladder.sources.batches import BatchLog
from payladder.sources.schemas import (
    DEAL_DETAILS,
    DEAL_PAGES,
    INTEGER,
    NUMBER,
    TEXT,
    TableSpec,
    columns,
)
from payladder.streaming.ledger import LANDING_ORDER, post_batch
from payladder.streaming.runner import CATCH_UP, Schedule, start, get_state_dir

COMPANY_BOOKING = TableSpec(
    "live_company_booking",
    columns(
        year=INTEGER,
        quarter=INTEGER,
        won_deals=INTEGER,
        company_booking_total=NUMBER,
        recurring_booking=NUMBER,
        company_booking_bonus=NUMBER,
    ),
    by_period=True,
)

DEAL_COLLABORATORS = TableSpec(
    "live_deal_collaborators",
    columns(
        page_id=INTEGER,
        position=INTEGER,
        request_id=INTEGER,
        deal_id=TEXT,
        collaborator_count=INTEGER,
    ),
)

# A detail matches a page if it arrives at most this long after the page.
_JOIN_WINDOW_MICROS = timedelta(hours=24) // timedelta(microseconds=1)


def stream_company_booking(
    landing: Landing,
    warehouse: Warehouse,
    schedule: Schedule = CATCH_UP,
    plan: Plan = DEFAULT_PLAN,
) -> StreamingQuery:
    """Update each quarter's booking total and bonus as deals are won, repriced, redated or later lost."""
    state_dir = get_state_dir(warehouse, "company_booking")

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        versions = parse_deals(crm.parse_deal_records(pages)).select(
            *named_columns(
                id="deal_id",
                landed=LANDING_ORDER,
                counts="booked",
                amount_cents=AMOUNT_CENTS,
            ),
            *PERIOD_KEYS,
            "is_recurring_business",
        )
        post_batch(
            versions,
            batch_id,
            state_dir,
            warehouse.table(COMPANY_BOOKING),
            partial(_update_booking_totals, plan=plan),
        )

    return start(
        landing.stream(DEAL_PAGES, schedule.files_per_batch),
        process_batch,
        state_dir,
        schedule,
    )


def stream_deal_collaborators(
    landing: Landing, warehouse: Warehouse, schedule: Schedule = CATCH_UP
) -> StreamingQuery:
    """Join each won record to its deal's details that arrive in the next 24 hours, and append the matches.

    Both feeds are buffered in a table rather than in stream-stream join state, so either may run arbitrarily
    far ahead of the other, and a deal that skews one feed is split across tasks like any hot key.
    """
    state_dir = get_state_dir(warehouse, "deal_collaborators")
    won_deals = crm.parse_deal_records(
        landing.stream(DEAL_PAGES, schedule.files_per_batch)
    ).filter(IS_WON)
    details = crm.deal_details(landing.stream(DEAL_DETAILS, schedule.files_per_batch))
    common_cols = ("deal_id", "unix_micros(fetched_at) AS landed")
    count_expr = "CAST(array_size(collaborators) AS BIGINT) AS collaborator_count"
    feeds = [
        won_deals.selectExpr(*common_cols, "page_id", "position"),
        details.selectExpr(*common_cols, "request_id", count_expr),
    ]
    events = union_by_name(feeds).filter("deal_id IS NOT NULL")
    join_buffer = BatchLog(warehouse.spark, f"{state_dir}/arrivals", events.schema)
    target = warehouse.table(DEAL_COLLABORATORS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if target.notes().get("batch") == batch_id:
            return
        incoming = join_buffer.write(batch, batch_id)
        min_landed, max_landed = incoming.selectExpr(
            "min(landed)", "max(landed)"
        ).first()
        if min_landed is None:
            return
        # This predicate is pushed down to the scan, which skips files too old to contain a match.
        window_filter = f"landed BETWEEN {min_landed - _JOIN_WINDOW_MICROS} AND {max_landed + _JOIN_WINDOW_MICROS}"
        buffered = join_buffer.merged_before(batch_id, "landed").filter(window_filter)
        matches = union_by_name(
            [
                _join_deal_details(incoming, buffered.unionByName(incoming)),
                _join_deal_details(buffered, incoming),
            ]
        )
        with target.change(f"stream batch {batch_id}") as table:
            table.append(matches.select(*DEAL_COLLABORATORS.schema.names))
            table.note(batch=batch_id)

    return start(events, process_batch, state_dir, schedule)


def _join_deal_details(record_source: DataFrame, detail_source: DataFrame) -> DataFrame:
    """Range-join records to details, keyed on deal and day so each record is compared with only two days of details."""
    day = f"landed DIV {_JOIN_WINDOW_MICROS}"
    records = record_source.filter("page_id IS NOT NULL").selectExpr(
        "deal_id",
        f"explode(array({day}, {day} + 1)) AS day",
        "page_id",
        "position",
        "landed AS page_landed",
    )
    details = detail_source.filter("request_id IS NOT NULL").selectExpr(
        "deal_id", f"{day} AS day", "request_id", "collaborator_count", "landed"
    )
    return records.join(details, ["deal_id", "day"]).filter(
        f"landed - page_landed BETWEEN 0 AND {_JOIN_WINDOW_MICROS}"
    )


def _update_booking_totals(
    stored: DataFrame, postings: DataFrame, plan: Plan
) -> DataFrame:
    stored_cols = named_columns(
        booking_cents=to_cents("company_booking_total"),
        recurring_cents=to_cents("recurring_booking"),
    )
    delta_cols = named_columns(
        won_deals="sign",
        booking_cents="sign * amount_cents",
        recurring_cents="IF(is_recurring_business, sign * amount_cents, 0)",
    )
    totals = sum_by_key(
        PERIOD_KEYS,
        stored.select(*PERIOD_KEYS, "won_deals", *stored_cols),
        postings.select(*PERIOD_KEYS, *delta_cols),
    )
    output_cols = named_columns(
        recurring_booking=to_dollars("recurring_cents"),
        company_booking_bonus=double("company_booking_bonus"),
    )
    with_bonus = company_booking_bonus(
        with_targets(totals.filter("won_deals > 0"), plan), plan
    )
    return with_bonus.select(
        *PERIOD_KEYS, "won_deals", "company_booking_total", *output_cols
    )

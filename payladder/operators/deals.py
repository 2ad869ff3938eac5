"""Transform raw CRM records into the deals table and validate the CRM feed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from payladder.functions.dates import period_columns
from payladder.functions.exact import to_cents
from payladder.functions.expressions import (
    Sql,
    between,
    case_when,
    first_matching_label,
    literal,
    named_columns,
    with_columns,
)
from payladder.functions.parsing import parse_amount, parse_timestamp, parse_local_date
from payladder.operators.matching import resolve_consultant
from payladder.relational.chains import find_reachable_links
from payladder.relational.grouping import first_per_group, union_by_name
from payladder.relational.joins import lookup_join
from payladder.relational.versions import build_scd2_history
from payladder.sources.documents import get_latest_records
from payladder.sources.schemas import DEALS
from payladder.sources.scratch import materialize

# CRM stages of a closed deal. Matching is case-sensitive: 'ClosedWon' does not count as won.
IS_WON = "dealstage <=> 'closedwon'"
IS_LOST = "dealstage <=> 'closedlost'"

# A deal is recurring business if its name contains one of these words.
RECURRING_KEYWORDS = ("renewal", "subscription", "recurring", "maintenance")

# Every deal from the CRM is booked as professional services.
DEAL_TYPE = "PS"

# A missing amount defaults to zero; a malformed amount parses to null.
_AMOUNT = f"IF(coalesce(amount, '') = '', 0D, {parse_amount('amount')})"


def flag_recurring(deal_name: Sql, keywords: Sequence[str] = RECURRING_KEYWORDS) -> Sql:
    """Build a case-insensitive substring check for any of the keywords. Note that 'Non-recurring' also matches."""
    conditions = [
        f"contains(lower({deal_name}), {literal(keyword.lower())})"
        for keyword in keywords
    ]
    return f"({' OR '.join(conditions) or 'false'})"


def parse_deals(records: DataFrame) -> DataFrame:
    """Add typed columns and a ``booked`` flag, which is true for valid records of won deals."""
    close_date = parse_local_date("closedate")
    parsed = with_columns(
        records,
        deal_name="dealname",
        deal_amount=_AMOUNT,
        closed_at=parse_timestamp("closedate"),
        close_date=close_date,
        is_recurring_business=flag_recurring("dealname"),
        **period_columns(close_date),
    )
    rejection_reason = _rejection_reason("closed_at", "deal_amount")
    return with_columns(parsed, booked=f"{IS_WON} AND {rejection_reason} IS NULL")


def validate_deals(records: DataFrame) -> DataFrame:
    """Set a rejection ``reason`` on won records that cannot be loaded. A missing or unmapped owner is allowed."""
    return with_columns(
        records,
        reason=f"IF({IS_WON}, {_rejection_reason(parse_timestamp('closedate'), _AMOUNT)}, reason)",
    )


def get_latest_deals(records: DataFrame) -> DataFrame:
    """Return the latest record for each deal, parsed."""
    return parse_deals(get_latest_records(records, "deal_id"))


def closed_won_deals(
    records: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return deals whose latest record is won and valid, and that closed between ``start`` and ``end`` inclusive."""
    return get_latest_deals(records).filter(
        f"booked AND {between('closed_at', start, end)}"
    )


def get_latest_collaborators(details: DataFrame) -> DataFrame:
    """Return the latest ``collaborators`` list for each deal. An empty list also supersedes earlier ones."""
    valid_details = details.filter("deal_id IS NOT NULL")
    return first_per_group(
        valid_details, ["deal_id"], "fetched_at DESC, request_id DESC"
    ).select("deal_id", "collaborators")


def expand_collaborators(won_deals: DataFrame, details: DataFrame) -> DataFrame:
    """Explode deals into one row per participant, with their ``owner_id`` and ``participation_type``."""
    # Use a sort-merge join: both sides are already partitioned by deal, and compressed JSON skews size estimates low.
    with_collaborators = won_deals.join(
        get_latest_collaborators(details).hint("merge"), "deal_id", "left"
    )
    participants = with_collaborators.selectExpr(
        "* EXCEPT (owner_id, collaborators)",
        "posexplode(concat(array(owner_id), coalesce(collaborators, array()))) AS (seat, owner_id)",
    )
    return with_columns(
        participants, participation_type="IF(seat = 0, 'Owner', 'Collaborator')"
    ).drop("seat")


def map_channel(channels: Mapping[str, str] | None) -> Sql:
    """Map the CRM lead source through ``channels``, leaving unmapped sources unchanged."""
    branches = [
        (f"hs_analytics_source = {literal(source)}", literal(channel))
        for source, channel in (channels or {}).items()
    ]
    return case_when(branches, "hs_analytics_source")


def normalize_deals(
    participants: DataFrame,
    identities: DataFrame,
    channels: Mapping[str, str] | None = None,
    clients: DataFrame | None = None,
) -> DataFrame:
    """Conform rows to the deals schema. Each participant is credited the full amount, in the deal's own currency.

    The feed has no client name. Deals found in ``clients`` take their client from it, and also their
    channel unless ``channels`` is given.
    """
    derived_columns = {
        "client_name": "CAST(NULL AS STRING)",
        "channel": map_channel(channels),
    }
    if clients is not None:
        participants = participants.join(
            clients.select("deal_id", *derived_columns), "deal_id", "left"
        )
        derived_columns = {
            "channel": (
                derived_columns["channel"]
                if channels
                else "coalesce(channel, hs_analytics_source)"
            )
        }
    resolved = resolve_consultant(participants, "owner_id", identities)
    return with_columns(
        resolved, **derived_columns, deal_type=literal(DEAL_TYPE)
    ).select(*DEALS.schema.names)


def deal_stage_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each deal's stage, amount and owner, comparing raw strings in ingestion order."""
    tracked_columns = ("dealstage", "amount", "owner_id")
    order_columns = ("fetched_at", "page_id", "position")
    observations = materialize(
        records.filter("deal_id IS NOT NULL").select(
            "deal_id", *order_columns, *tracked_columns
        )
    )
    return build_scd2_history(observations, "deal_id", tracked_columns, order_columns)


def reconcile_deal_feed(records: DataFrame, deals: DataFrame) -> DataFrame:
    """Reconcile the deals table against the latest CRM record of each deal that is won or already stored."""
    feed = get_latest_deals(records).selectExpr(
        "deal_id", f"{IS_WON} AS won", "deal_amount AS feed_amount"
    )
    stored = deals.groupBy("deal_id").agg(
        *named_columns(stored_amount="max(deal_amount)", stored_rows="count(*)")
    )
    status = first_matching_label(
        not_loaded="stored_rows IS NULL",
        no_longer_won="NOT won",
        agrees=f"{to_cents('feed_amount')} = {to_cents('stored_amount')}",
        amount_differs="true",
    )
    joined = feed.join(stored, "deal_id", "left").filter(
        "won OR stored_rows IS NOT NULL"
    )
    return joined.selectExpr(
        "deal_id",
        f"{status} AS status",
        "feed_amount",
        "stored_amount",
        "coalesce(stored_rows, 0) AS stored_rows",
    )


def deal_pull_completeness(pages: DataFrame) -> DataFrame:
    """Classify each pull's pagination as 'complete' (cursors lead from the first page to a last), 'broken' or 'loop'.

    If a cursor was requested more than once, its latest readable page is used.
    """
    link_columns = named_columns(
        node="after_cursor",
        next_node="next_cursor",
        readable="page IS NOT NULL",
        records="coalesce(array_size(page.results), 0)",
    )
    requests = pages.select("pull_id", "page_id", "fetched_at", *link_columns)
    latest_requests = first_per_group(
        requests, ["pull_id", "node"], "readable DESC, fetched_at DESC, page_id DESC"
    )
    cursors = materialize(latest_requests.drop("page_id", "fetched_at"))
    links = cursors.filter("readable").drop("readable")
    readable_cursors = links.selectExpr(
        "pull_id", "node AS next_node", "true AS leads_on"
    )
    visited = lookup_join(
        find_reachable_links(links, "pull_id"),
        readable_cursors,
        ["pull_id", "next_node"],
    )

    aggregations = named_columns(
        pages="count_if(readable)",
        pages_reached="count(records)",
        records_reached="coalesce(sum(records), 0)",
        steps="count(leads_on)",
        missing_cursor="max(next_node) FILTER (WHERE leads_on IS NULL)",
    )
    totals = (
        union_by_name([visited, cursors.select("pull_id", "readable")])
        .groupBy("pull_id")
        .agg(*aggregations)
    )
    status = first_matching_label(
        broken="pages_reached = 0 OR missing_cursor IS NOT NULL",
        loop="steps = pages_reached",
        complete="true",
    )
    return totals.selectExpr(
        "pull_id",
        f"{status} AS status",
        "pages_reached",
        "records_reached",
        "pages - pages_reached AS pages_unreached",
        "missing_cursor",
    )


def _rejection_reason(closed_at: Sql, amount: Sql) -> Sql:
    return first_matching_label(
        missing_id="deal_id IS NULL",
        bad_close_date=f"{closed_at} IS NULL",
        bad_amount=f"{amount} IS NULL",
        missing_name="dealname IS NULL",
    )

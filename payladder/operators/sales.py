"""Sales analytics: booking breakdowns, client resolution for CRM deals, and commission forecasts from open deals."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame

from payladder.functions.exact import (
    CENTS_PER_DOLLAR,
    to_cents,
    to_dollars,
    double,
    safe_divide,
)
from payladder.functions.expressions import (
    Sql,
    case_when,
    first_matching_label,
    literal,
    named_columns,
    with_columns,
)
from payladder.functions.parsing import parse_amount
from payladder.operators.deals import map_channel
from payladder.operators.measures import (
    AMOUNT_CENTS,
    CONSULTANT_PERIOD_KEYS,
    eligible_consultants,
    tcv_terms,
)
from payladder.periods import PERIOD_KEYS, Period, within
from payladder.plans import DEFAULT_PLAN, Plan, Role, rules
from payladder.relational.grouping import sum_by_key
from payladder.relational.joins import lookup_join

# Maps CRM lead sources to the channel names used in the deals table.
DEFAULT_CHANNELS = {
    "REFERRAL": "Referral",
    "PARTNER_LEAD": "Partner",
    "TRADE_FAIR": "Event",
    "COLD_CALL": "Outbound",
}

_DIMENSIONS = ("client_name", "channel", "deal_type")


def booking_sources(deals: DataFrame, periods: Collection[Period]) -> DataFrame:
    """Break down each period's bookings by client, channel and deal type, including the amount from returning clients.

    Deals are deduplicated as in the company booking, taking the minimum value of each dimension across their rows.
    A client is returning if they had a deal in an earlier period within ``periods``.
    """
    deal_amounts = with_columns(within(deals, periods), amount_cents=AMOUNT_CENTS)
    deduplicated = deal_amounts.groupBy(
        *PERIOD_KEYS, "deal_id", "amount_cents", "is_recurring_business"
    ).agg(*named_columns(**{name: f"min({name})" for name in _DIMENSIONS}))
    # Aggregate before the window so that even the largest client has only a few rows per period.
    sales = deduplicated.groupBy(*PERIOD_KEYS, *_DIMENSIONS).agg(
        *named_columns(deal_count="count(*)", cents="nvl(sum(amount_cents), 0)")
    )
    is_returning = "client_name <> '' AND (year, quarter) > min((year, quarter)) OVER (PARTITION BY client_name)"
    stack_args = ", ".join(f"{literal(name)}, {name}" for name in _DIMENSIONS)
    unpivoted = with_columns(
        sales, returning_cents=f"IF({is_returning}, cents, 0)"
    ).selectExpr(
        *PERIOD_KEYS,
        f"stack({len(_DIMENSIONS)}, {stack_args}) AS (dimension, dimension_value)",
        "deal_count",
        "cents",
        "returning_cents",
    )
    totals = sales.groupBy(*PERIOD_KEYS).agg(*named_columns(total_cents="sum(cents)"))
    output_cols = named_columns(
        booking=to_dollars("cents"),
        returning_booking=to_dollars("returning_cents"),
        share_pct=safe_divide("100D * cents", "total_cents"),
    )
    group_keys = (*PERIOD_KEYS, "dimension", "dimension_value")
    return lookup_join(sum_by_key(group_keys, unpivoted), totals, PERIOD_KEYS).select(
        *group_keys, "deal_count", *output_cols
    )


def resolve_clients_and_channels(
    won_deals: DataFrame, stored_deals: DataFrame, channels: Mapping[str, str]
) -> DataFrame:
    """Infer the client of each won CRM deal, since the CRM does not provide one, and map its channel.

    The client comes from ``stored_deals`` with the same deal ID, falling back to deals whose name has the same
    first word. The candidate with the most matching deals is chosen, with ties broken by ascending client name.
    """
    known_clients = stored_deals.filter("deal_id IS NOT NULL AND client_name <> ''")
    known_clients = known_clients.selectExpr(
        "deal_id", "client_name", f"{_first_word('deal_name')} AS lead_word"
    ).distinct()

    def get_top_client(key: str) -> DataFrame:
        deal_counts = known_clients.groupBy(key, "client_name").agg(
            *named_columns(deals="count(DISTINCT deal_id)")
        )
        top_client = "struct(min(struct(-deals, client_name)).client_name AS client, count(*) AS candidates)"
        return deal_counts.groupBy(key).agg(*named_columns(**{f"by_{key}": top_client}))

    deals = won_deals.select(
        "deal_id",
        *named_columns(
            lead_word=_first_word("deal_name"),
            channel=f"nvl({map_channel(channels)}, '')",
        ),
    )
    matched = lookup_join(
        deals.join(get_top_client("deal_id"), "deal_id", "left"),
        get_top_client("lead_word"),
        ["lead_word"],
    )
    output_cols = named_columns(
        client_name="coalesce(by_deal_id, by_lead_word).client",
        matched_by=first_matching_label(
            deal_id="by_deal_id IS NOT NULL",
            name="by_lead_word IS NOT NULL",
            none="true",
        ),
        candidate_count="coalesce(by_deal_id.candidates, by_lead_word.candidates, 0)",
    )
    return matched.select("deal_id", *output_cols, "channel")


def get_open_deals(
    current_deals: DataFrame, identities: DataFrame, since: date
) -> DataFrame:
    """Return open deals of known owners closing on or after ``since``, with cents and CRM win probability (``chance``)."""
    open_deals = current_deals.filter(
        "lower(trim(dealstage)) NOT IN ('closedwon', 'closedlost') AND deal_amount > 0 "
        f"AND closed_at IS NOT NULL AND close_date >= {literal(since)}"
    )
    crm_probability = "try_cast(hs_deal_stage_probability AS DECIMAL(19, 18))"
    probability = f"IF({parse_amount('hs_deal_stage_probability')} BETWEEN 0 AND 1 AND {crm_probability} <= 1, {crm_probability}, 0.0)"
    joined = lookup_join(
        open_deals,
        identities.withColumnRenamed("source_key", "owner_id"),
        ["owner_id"],
        "inner",
    )
    return joined.select(
        *CONSULTANT_PERIOD_KEYS,
        *named_columns(amount_cents=to_cents("deal_amount"), chance=probability),
    )


def commission_outlook(
    open_deals: DataFrame,
    won_deals: DataFrame,
    roster: DataFrame,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Forecast the commission for each commissioned consultant and period with open deals.

    Projected TCV is won TCV plus each open deal's amount weighted by its win probability. ``deals_to_next_tier`` is
    the minimum number of open deals that must be won in full to reach the next tier, or null if it is unreachable.
    """
    has_commission = rules.case_by_role(
        plan, lambda role: literal(bool(role.commission))
    )
    sellers = (
        eligible_consultants(roster).filter(has_commission).groupBy("consultant_id")
    )
    terms = named_columns(
        open_deals="1",
        open_cents="amount_cents",
        likely_cents="CAST(amount_cents AS DECIMAL(18)) * chance",
    )
    totals = sum_by_key(
        CONSULTANT_PERIOD_KEYS,
        open_deals.select(*CONSULTANT_PERIOD_KEYS, *terms),
        tcv_terms(won_deals),
    )
    totals = totals.filter("open_deals > 0").join(
        sellers.agg(*named_columns(plan_type="min(plan_type)")), "consultant_id"
    )
    totals = with_columns(totals, tcv_cents="nvl(tcv_cents, 0)")
    totals = with_columns(totals, gap=rules.case_by_role(plan, _cents_to_next_tier))

    projected_cents = (
        "(CAST(tcv_cents AS DECIMAL(18)) + CAST(likely_cents AS DECIMAL(36, 18)))"
    )
    projected_dollars = f"CAST({projected_cents} AS DECIMAL(28, 11)) * 0.01"
    output_cols = named_columns(
        open_tcv=to_dollars("open_cents"),
        won_tcv=to_dollars("tcv_cents"),
        projected_tcv=double(projected_dollars),
        projected_commission=double(
            f"{projected_dollars} * CAST({rules.commission_rate(plan, projected_cents)} AS DECIMAL(5, 4))"
        ),
    )
    outlook = totals.join(
        _min_deals_to_next_tier(open_deals, totals),
        list(CONSULTANT_PERIOD_KEYS),
        "left",
    )
    return outlook.select(
        "consultant_id", *PERIOD_KEYS, "open_deals", *output_cols, "deals_to_next_tier"
    )


def _cents_to_next_tier(role: Role) -> Sql:
    thresholds = [
        int(tier.threshold * CENTS_PER_DOLLAR) + (tier.comparison == ">")
        for tier in role.commission
    ]
    return case_when(
        (
            (f"tcv_cents < {threshold}", f"{threshold} - tcv_cents")
            for threshold in thresholds
        ),
        "NULL",
    )


def _min_deals_to_next_tier(open_deals: DataFrame, totals: DataFrame) -> DataFrame:
    """Count the deals needed, largest first. Amounts are capped at the gap and grouped, so tier thresholds bound the window size."""
    gaps = totals.selectExpr(
        *CONSULTANT_PERIOD_KEYS, "CAST(gap AS BIGINT) AS gap", "open_cents"
    ).filter("open_cents >= gap")
    candidates = lookup_join(
        open_deals.filter("amount_cents > 0"), gaps, CONSULTANT_PERIOD_KEYS, "inner"
    )
    size_counts = candidates.groupBy(
        *CONSULTANT_PERIOD_KEYS, "gap", *named_columns(size="least(amount_cents, gap)")
    ).count()
    running_total = f"sum(size * count) OVER (PARTITION BY {', '.join(CONSULTANT_PERIOD_KEYS)} ORDER BY size DESC)"
    agg_cols = named_columns(
        deals_to_next_tier="sum(least(count, (missing + size - 1) DIV size))"
    )
    shortfalls = with_columns(
        size_counts, missing=f"gap - {running_total} + size * count"
    ).filter("missing > 0")
    return shortfalls.groupBy(*CONSULTANT_PERIOD_KEYS).agg(*agg_cols)


def _first_word(name: Sql) -> Sql:
    return f"nullif(lower(substring_index({name}, ' ', 1)), '')"

"""Sales queries: booking breakdowns and commission projections from open deals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payladder.functions.expressions import between
from payladder.operators import deals, sales
from payladder.periods import Period, within
from payladder.plans import DEFAULT_PLAN, Plan
from payladder.queries.defaults import CLOSE_PERIOD
from payladder.sources import Landing, Warehouse, crm
from payladder.sources.schemas import (
    DEAL_DETAILS,
    DEAL_PAGES,
    DEALS,
    IDENTITIES,
    ROSTER,
)
from payladder.sources.scratch import materialize


def booking_sources(
    spark: SparkSession, location: str, period: Period | None = None
) -> DataFrame:
    """Break down each period's bookings by client, channel and deal type, including the returning-client portion."""
    warehouse = Warehouse(spark, location).as_of()
    return within(
        sales.booking_sources(warehouse.read(DEALS), warehouse.periods()),
        [period] if period else None,
    )


def commission_outlook(
    spark: SparkSession,
    location: str,
    period: Period = CLOSE_PERIOD,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Project each seller's commission from ``period`` onward and the fewest open deals needed for the next tier."""
    landing = Landing(spark, location)
    latest_deals_df = deals.get_latest_deals(
        crm.parse_deal_records(landing.read(DEAL_PAGES))
    ).drop("raw")
    current_deals_df = materialize(
        latest_deals_df.filter(between("close_date", period.first_day, None))
    )
    participants_df = deals.expand_collaborators(
        current_deals_df.filter("booked"), crm.deal_details(landing.read(DEAL_DETAILS))
    )
    won_deals_df = deals.normalize_deals(participants_df, landing.read(IDENTITIES))
    open_deals_df = sales.get_open_deals(
        current_deals_df, landing.read(IDENTITIES), period.first_day
    )
    return sales.commission_outlook(
        open_deals_df, won_deals_df, Warehouse(spark, location).read(ROSTER), plan
    )

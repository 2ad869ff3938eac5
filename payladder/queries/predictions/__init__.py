"""Prediction queries. Each trains on data before a cutoff and returns known outcomes alongside its predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from payladder.models import forecast, predictions
from payladder.periods import Period
from payladder.queries.defaults import CLOSE_PERIOD
from payladder.sources import Landing, Warehouse, crm
from payladder.sources.schemas import ASSIGNMENTS, DEAL_PAGES, DEALS, HOURS

_LAST_FULL_PERIOD = Period(2025, 1)
_RECENT_DEALS_FROM = date(2025, 5, 1)


def predict_late_projects(
    spark: SparkSession, location: str, from_year: int = CLOSE_PERIOD.year
) -> DataFrame:
    """Predict the probability that each current assignment finishes late, putting the timeline bonus at risk."""
    return predictions.predict_late_projects(
        Warehouse(spark, location).read(ASSIGNMENTS), from_year
    )


def forecast_quarter_hours(
    spark: SparkSession,
    location: str,
    period: Period = _LAST_FULL_PERIOD,
    early_weeks: int = 6,
) -> DataFrame:
    """Forecast each consultant's total hours for a period from its first ``early_weeks`` weeks."""
    return forecast.forecast_quarter_hours(
        Warehouse(spark, location).read(HOURS), period, early_weeks
    )


def predict_deal_win(
    spark: SparkSession, location: str, from_date: date = _RECENT_DEALS_FROM
) -> DataFrame:
    """Predict the win probability of each recent or open deal."""
    return predictions.predict_deal_win(
        crm.parse_deal_records(Landing(spark, location).read(DEAL_PAGES)), from_date
    )


def learn_recurring_flag(
    spark: SparkSession, location: str, from_year: int = CLOSE_PERIOD.year
) -> DataFrame:
    """Classify recent deals as recurring business by name, including those that keyword matching misses."""
    return predictions.learn_recurring_flag(
        Warehouse(spark, location).read(DEALS), from_year
    )

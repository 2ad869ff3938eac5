"""Forecast quarterly hours from the first weeks of the quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payladder.functions.exact import to_hours
from payladder.functions.expressions import literal, named_columns
from payladder.operators.matching import UNKNOWN_CONSULTANT
from payladder.operators.measures import CONSULTANT_PERIOD_KEYS, LOGGED_MS
from payladder.periods import Period, within

_WEEKS_PER_QUARTER = 13


def forecast_quarter_hours(
    timesheets: DataFrame, period: Period, early_weeks: int = 6
) -> DataFrame:
    """Predict each consultant's total hours for ``period`` from its first weeks, alongside actual hours to date.

    Early hours are scaled by the median ratio of total to early hours in prior periods, or prorated over the
    quarter if there is no history. The median is robust to outliers such as shared logins or mistyped hours.
    """
    matched_timesheets = timesheets.filter(
        f"consultant_id <> {literal(UNKNOWN_CONSULTANT)}"
    )
    history = matched_timesheets.filter(
        f"year < {period.year:d} OR (year = {period.year:d} AND quarter < {period.quarter:d})"
    )
    # An exact median stores a count per distinct value, so clamp and round the ratios to keep cardinality low.
    median_growth = f"median(round(least(greatest(actual_ms / early_ms, 0), {_WEEKS_PER_QUARTER}), 2))"
    growth_factor = (
        _aggregate_early_and_actual_hours(history, early_weeks)
        .filter("early_ms > 0")
        .selectExpr(
            f"coalesce({median_growth}, {_WEEKS_PER_QUARTER}D / {early_weeks:d})"
        )
    )
    current_hours = _aggregate_early_and_actual_hours(
        within(matched_timesheets, [period]), early_weeks
    ).withColumn("growth", growth_factor.scalar())
    output_columns = named_columns(
        early_hours=to_hours("early_ms"),
        actual_hours=to_hours("actual_ms"),
        predicted_hours=f"greatest({to_hours('early_ms')} * growth, 0)",
    )
    return current_hours.select("consultant_id", *output_columns)


def _aggregate_early_and_actual_hours(
    timesheets: DataFrame, early_weeks: int
) -> DataFrame:
    """Sum early and total logged time per consultant and period, dropping groups with no early rows."""
    is_valid_period = "year BETWEEN 1 AND 9999 AND quarter BETWEEN 1 AND 4"
    quarter_start = f"IF({is_valid_period}, make_date(CAST(year AS INT), CAST(3 * quarter - 2 AS INT), 1), NULL)"
    is_early_week = f"week_start_date < date_add({quarter_start}, {7 * early_weeks:d})"
    total_logged_ms = f"sum(coalesce({LOGGED_MS}, 0))"
    aggregations = named_columns(
        early_ms=f"{total_logged_ms} FILTER (WHERE {is_early_week})",
        actual_ms=total_logged_ms,
    )
    return (
        timesheets.groupBy(*CONSULTANT_PERIOD_KEYS)
        .agg(*aggregations)
        .filter("early_ms IS NOT NULL")
    )

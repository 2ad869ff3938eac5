"""Queries over bonus results for all consultants: lookups, recommendations, comparisons and cost.

Results are calculated with ``plan``, or the default plan. If ``stored`` is set, they are read from the results
table instead, and each period is evaluated against the plan it was paid under.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from payladder.functions.expressions import literal
from payladder.operators import advice, explanations, insights
from payladder.periods import Period
from payladder.plans import Plan
from payladder.queries.results import Results


def consultant_bonus(
    spark: SparkSession,
    location: str,
    consultant_id: str | None = None,
    quarter: int | None = None,
    year: int | None = None,
    plan: Plan | None = None,
    stored: bool = False,
) -> DataFrame:
    """Return each consultant's result for the given quarter and year, or their latest if either is omitted."""
    results = Results(spark, location, plan, stored)
    candidates_df = (
        results.of(Period(year, quarter)) if quarter and year else results.recent()
    )
    return insights.consultant_bonus(candidates_df, consultant_id)


def bonus_breakdown(
    spark: SparkSession,
    location: str,
    consultant_id: str | None = None,
    quarter: int | None = None,
    year: int | None = None,
    plan: Plan | None = None,
    stored: bool = False,
) -> DataFrame:
    """Break each consultant's bonus down into eight components in three categories."""
    return insights.bonus_breakdown(
        consultant_bonus(spark, location, consultant_id, quarter, year, plan, stored)
    )


def improvement_recommendations(
    spark: SparkSession,
    location: str,
    consultant_id: str | None = None,
    plan_type: str | None = None,
    plan: Plan | None = None,
    stored: bool = False,
) -> DataFrame:
    """Return one recommendation for each consultant whose latest result is below their role's top tier."""
    results = Results(spark, location, plan, stored)
    latest_df = insights.consultant_bonus(results.recent(), consultant_id)
    return results.judge(
        latest_df, partial(advice.improvement_recommendations, plan_type=plan_type)
    )


def next_tier_gap(
    spark: SparkSession,
    location: str,
    consultant_id: str | None = None,
    plan: Plan | None = None,
    stored: bool = False,
) -> DataFrame:
    """Compute each consultant's gap to the next tier and the top tier of their main bonus."""
    results = Results(spark, location, plan, stored)
    return results.judge(
        insights.consultant_bonus(results.recent(), consultant_id), advice.next_tier_gap
    )


def advisor_explanations(
    spark: SparkSession,
    location: str,
    language: str = "es",
    consultant_id: str | None = None,
    plan: Plan | None = None,
    stored: bool = False,
) -> DataFrame:
    """Generate a short explanation of each consultant's latest bonus and how to increase it, in 'es' or 'en'."""
    results = Results(spark, location, plan, stored)
    latest_df = insights.consultant_bonus(
        insights.with_peer_averages(results.recent()), consultant_id
    )
    return results.judge(
        latest_df,
        partial(explanations.explain, phrases=explanations.LANGUAGES[language]),
    )


def plan_dashboard(
    spark: SparkSession,
    location: str,
    period: Period | None = None,
    plan: Plan | None = None,
    stored: bool = False,
) -> DataFrame:
    """Summarize headcount, bonus range, attainment and efficiency per plan and period."""
    return insights.plan_dashboard(Results(spark, location, plan, stored).of(period))


def compare_performance(
    spark: SparkSession,
    location: str,
    period: Period | None = None,
    consultant_id: str | None = None,
    plan: Plan | None = None,
    stored: bool = False,
) -> DataFrame:
    """Compare each consultant's bonus with the mean for their plan in the same period."""
    return _filter_by_consultant(
        insights.compare_performance(Results(spark, location, plan, stored).of(period)),
        consultant_id,
    )


def bonus_leaderboard(
    spark: SparkSession,
    location: str,
    period: Period | None = None,
    size: int = 10,
    plan: Plan | None = None,
    stored: bool = False,
) -> DataFrame:
    """Return the top consultants by bonus for each plan and period."""
    results = Results(spark, location, plan, stored)
    return results.judge(
        results.of(period), partial(insights.bonus_leaderboard, size=size)
    )


def bonus_trend(
    spark: SparkSession, location: str, plan: Plan | None = None, stored: bool = False
) -> DataFrame:
    """Return each consultant's bonus trend: quarter-over-quarter change, year to date and trailing four quarters."""
    return insights.bonus_trend(Results(spark, location, plan, stored).of())


def payout_cost_rollup(
    spark: SparkSession, location: str, plan: Plan | None = None, stored: bool = False
) -> DataFrame:
    """Roll up bonus cost by category for finance, per plan and quarter with quarterly, yearly and grand totals."""
    return insights.payout_cost_rollup(Results(spark, location, plan, stored).of())


def approx_bonus_percentiles(
    spark: SparkSession,
    location: str,
    period: Period | None = None,
    plan: Plan | None = None,
    stored: bool = False,
) -> DataFrame:
    """Compute approximate percentiles of total bonus per plan and period, for budgeting."""
    return insights.bonus_percentiles(Results(spark, location, plan, stored).of(period))


def tier_bunching(
    spark: SparkSession,
    location: str,
    period: Period | None = None,
    plan: Plan | None = None,
    stored: bool = False,
) -> DataFrame:
    """Count the consultants just above and just below each tier threshold of their main ladder."""
    results = Results(spark, location, plan, stored)
    return results.judge(results.of(period), advice.tier_bunching)


def _filter_by_consultant(rows: DataFrame, consultant_id: str | None) -> DataFrame:
    """Filter to one consultant, if given. Apply this last so that peer comparisons still include all peers."""
    return (
        rows
        if consultant_id is None
        else rows.filter(f"consultant_id = {literal(consultant_id)}")
    )

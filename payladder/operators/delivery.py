"""Delivery reports that compare logged hours with sold and assigned work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payladder.functions.dates import (
    WORKDAYS_PER_WEEK,
    week_start_from_index,
    week_index,
    workday_index,
)
from payladder.functions.exact import MS_PER_HOUR, to_hours, rounded_divide, safe_divide
from payladder.functions.expressions import (
    all_not_null,
    first_matching_label,
    named_columns,
    with_columns,
)
from payladder.operators.measures import (
    ASSIGNMENT_KEYS,
    CONSULTANT_PERIOD_KEYS,
    LOGGED_MS,
    SOW_MS,
    eligible_consultants,
)
from payladder.periods import PERIOD_KEYS
from payladder.plans import DEFAULT_PLAN, Plan
from payladder.plans.rules import if_delivery_role
from payladder.relational.grouping import union_by_name, sum_by_key
from payladder.relational.intervals import find_gaps
from payladder.relational.joins import lookup_join


def weekly_hours(timesheets: DataFrame) -> DataFrame:
    """Aggregate hours per consultant, project and week. A week that spans two periods yields a row in each."""
    return timesheets.groupBy(
        "consultant_id", "project_id", "week_start_date", *PERIOD_KEYS
    ).agg(
        *named_columns(
            week_end_date="max(week_end_date)",
            week_number="max(week_number)",
            logged_hours=to_hours(f"sum({LOGGED_MS})"),
            row_count="count(*)",
        )
    )


def timesheet_gaps(
    timesheets: DataFrame, roster: DataFrame, plan: Plan = DEFAULT_PLAN
) -> DataFrame:
    """Find ranges of weeks with no timesheet between two reported weeks, for consultants in delivery roles."""
    delivery_consultants = (
        eligible_consultants(roster)
        .filter(if_delivery_role(plan, "true"))
        .select("consultant_id")
        .distinct()
    )
    reported_weeks = timesheets.selectExpr(
        "consultant_id", f"{week_index('week_start_date')} AS point"
    )
    output_columns = named_columns(
        first_missing_week=week_start_from_index("first_missing"),
        last_missing_week=week_start_from_index("last_missing"),
        missing_weeks="last_missing - first_missing + 1",
    )
    # An inner join runs on the small aggregated result. Spark would push a semi join down to the raw, skewed table.
    return (
        find_gaps(reported_weeks, "consultant_id")
        .join(delivery_consultants, "consultant_id")
        .select("consultant_id", *output_columns)
    )


def staffing_load(
    assignments: DataFrame, timesheets: DataFrame, capacity_hours: float = 40
) -> DataFrame:
    """Return each consultant's planned and logged hours for every week from their first planned workday to their last.

    An assignment's statement of work (SOW) hours are spread evenly over its planned workdays, Monday to Friday.
    Duplicates are merged using the maximum hours and widest date range; assignments without hours, dates or workdays
    are dropped. A week is 'bench' without a project, 'overbooked' above ``capacity_hours``, and otherwise 'booked'.
    """
    aggregations = named_columns(
        sow_ms=f"max({SOW_MS})",
        begins=f"min({workday_index('planned_start_date')})",
        ends=f"max({workday_index('planned_end_date', including=True)})",
    )
    deduplicated = (
        assignments.filter(all_not_null(ASSIGNMENT_KEYS))
        .groupBy(*ASSIGNMENT_KEYS)
        .agg(*aggregations)
    )
    week_bounds = {
        "first_week": f"floor(begins / {WORKDAYS_PER_WEEK})",
        "last_week": f"floor((ends - 1) / {WORKDAYS_PER_WEEK})",
    }
    planned = with_columns(
        deduplicated.filter("sow_ms > 0 AND ends > begins"), **week_bounds
    )
    consultant_week_ranges = planned.groupBy("consultant_id").agg(
        *named_columns(first_week="min(first_week)", last_week="max(last_week)")
    )

    explode_weeks = "explode(sequence(first_week, last_week)) AS week"
    workdays_in_week = f"least(ends, {WORKDAYS_PER_WEEK} * (week + 1)) - greatest(begins, {WORKDAYS_PER_WEEK} * week)"
    allocation_columns = named_columns(
        project_count="1L",
        planned_ms=rounded_divide(f"sow_ms * ({workdays_in_week})", "ends - begins"),
    )
    totals = sum_by_key(
        ["consultant_id", "week"],
        consultant_week_ranges.selectExpr(
            "consultant_id",
            explode_weeks,
            "0L AS project_count",
            "0L AS planned_ms",
            "0L AS logged_ms",
        ),
        planned.selectExpr("*", explode_weeks).select(
            "consultant_id", "week", *allocation_columns
        ),
        timesheets.select(
            "consultant_id",
            *named_columns(week=week_index("week_start_date"), logged_ms=LOGGED_MS),
        ),
    )
    is_overbooked = f"planned_ms > {round(capacity_hours * MS_PER_HOUR)}"
    return totals.filter("project_count IS NOT NULL").select(
        "consultant_id",
        *named_columns(week_start_date=week_start_from_index("week")),
        "project_count",
        *named_columns(
            planned_hours=to_hours("planned_ms"), logged_hours=to_hours("logged_ms")
        ),
        *named_columns(
            status=first_matching_label(
                bench="project_count = 0", overbooked=is_overbooked, booked="true"
            )
        ),
    )


def hours_outside_assignment(
    timesheets: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Classify each consultant's hours as 'inside' or 'outside' an assignment's dates, 'undated' or 'unassigned'.

    A week is inside if it overlaps the date range; a null start or end is unbounded. Before the join,
    timesheets are aggregated by week and assignments to one range per start date, so the size of each
    side per join key is bounded by the number of distinct dates rather than the number of input rows.
    """
    weekly_totals = timesheets.groupBy(
        *ASSIGNMENT_KEYS, *PERIOD_KEYS, "week_start_date"
    ).agg(
        *named_columns(row_count="count(*)", logged_ms=f"sum(coalesce({LOGGED_MS}, 0))")
    )
    assignment_spans = (
        assignments.groupBy(
            *ASSIGNMENT_KEYS,
            *named_columns(first_day="coalesce(actual_start_date, planned_start_date)"),
        )
        .agg(
            *named_columns(
                last_day="IF(bool_or(actual_end_date IS NULL), NULL, max(actual_end_date))"
            )
        )
        .groupBy(*ASSIGNMENT_KEYS)
        .agg(*named_columns(spans="collect_list(struct(first_day, last_day))"))
    )
    has_no_overlap = "span.first_day > date_add(week_start_date, 6) OR span.last_day < week_start_date"
    status = first_matching_label(
        unassigned="spans IS NULL",
        undated="week_start_date IS NULL",
        inside=f"exists(spans, span -> ({has_no_overlap}) IS NOT TRUE)",
        outside="true",
    )
    return (
        weekly_totals.join(assignment_spans, list(ASSIGNMENT_KEYS), "left")
        .groupBy(*CONSULTANT_PERIOD_KEYS, *named_columns(status=status))
        .agg(
            *named_columns(row_count="sum(row_count)", hours=to_hours("sum(logged_ms)"))
        )
    )


def project_burn(timesheets: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each project's weekly and cumulative hours against its budget, the sum of its consultants' SOW hours."""
    weekly_totals = (
        timesheets.filter("week_start_date IS NOT NULL")
        .groupBy("project_id", "week_start_date")
        .agg(*named_columns(week_ms=f"sum(coalesce({LOGGED_MS}, 0))"))
    )
    assignment_budgets = assignments.groupBy(*ASSIGNMENT_KEYS).agg(
        *named_columns(budget_ms=f"max({SOW_MS})")
    )
    project_budgets = sum_by_key(
        ["project_id"], assignment_budgets.drop("consultant_id")
    )

    cumulative_window = "OVER (PARTITION BY project_id ORDER BY week_start_date)"
    running_totals = with_columns(
        weekly_totals.join(project_budgets, "project_id"),
        spent_ms=f"sum(week_ms) {cumulative_window}",
    )
    is_over_budget = "coalesce(spent_ms > budget_ms, false)"
    output_columns = named_columns(
        week_hours=to_hours("week_ms"),
        cumulative_hours=to_hours("spent_ms"),
        budget_hours=to_hours("budget_ms"),
        remaining_hours=to_hours("budget_ms - spent_ms"),
        first_overrun=f"{is_over_budget} AND count_if({is_over_budget}) {cumulative_window} = 1",
    )
    return running_totals.select("project_id", "week_start_date", *output_columns)


def deal_delivery_scorecard(
    deals: DataFrame, assignments: DataFrame, timesheets: DataFrame, surveys: DataFrame
) -> DataFrame:
    """Summarize hours, amount per hour and ratings per deal with projects. A shared project counts toward each deal."""
    rated_surveys = surveys.filter("satisfaction_stars IS NOT NULL")
    project_totals = sum_by_key(
        ["project_id"],
        timesheets.selectExpr("project_id", f"{LOGGED_MS} AS logged_ms"),
        rated_surveys.selectExpr(
            "project_id", "satisfaction_stars AS stars", "1 AS ratings"
        ),
    )
    deal_projects = (
        assignments.filter(all_not_null(["deal_id", "project_id"]))
        .select("deal_id", "project_id")
        .distinct()
    )
    booked_deals = deals.selectExpr("deal_id", "deal_amount", "true AS booked")
    aggregations = named_columns(
        booked="bool_or(booked)",
        deal_amount="max(deal_amount)",
        project_count="count(project_id)",
        hours_logged=to_hours("coalesce(sum(logged_ms), 0)"),
        rating_count="coalesce(sum(ratings), 0)",
        avg_stars=safe_divide("sum(stars)", "sum(ratings)"),
    )
    totals = (
        union_by_name(
            [lookup_join(deal_projects, project_totals, ["project_id"]), booked_deals]
        )
        .groupBy("deal_id")
        .agg(*aggregations)
    )
    return totals.filter("booked AND project_count > 0").selectExpr(
        "deal_id",
        "deal_amount",
        "project_count",
        "hours_logged",
        "IF(hours_logged > 0, deal_amount / hours_logged, NULL) AS amount_per_hour",
        "rating_count",
        "avg_stars",
    )


def project_headcount(timesheets: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate the number of distinct consultants who logged time on each project per quarter, per year and overall.

    A single scan builds one HyperLogLog sketch per project and quarter; yearly and overall counts merge
    those sketches. Each has at most ``2**lg_config_k`` registers, and the default gives about 1% error.
    """
    quarterly_sketches = (
        timesheets.filter(all_not_null([*ASSIGNMENT_KEYS, *PERIOD_KEYS]))
        .groupBy("project_id", *PERIOD_KEYS)
        .agg(
            *named_columns(
                row_count="count(*)",
                people=f"hll_sketch_agg(xxhash64(consultant_id), {lg_config_k:d})",
            )
        )
    )
    rollup_levels = "stack(3, 'quarter', year, quarter, 'year', year, NULL, 'all', NULL, NULL) AS (level, year, quarter)"
    return (
        quarterly_sketches.selectExpr(
            "project_id", rollup_levels, "row_count", "people"
        )
        .groupBy("project_id", "level", *PERIOD_KEYS)
        .agg(
            *named_columns(
                row_count="sum(row_count)",
                headcount="hll_sketch_estimate(hll_union_agg(people))",
            )
        )
    )

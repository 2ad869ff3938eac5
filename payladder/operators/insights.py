"""Reporting views over the results table for consultants, managers and finance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payladder.functions.exact import (
    double,
    to_hours,
    to_millis,
    to_money_decimal,
    safe_divide,
    to_wide_decimal,
)
from payladder.functions.expressions import Sql, literal, named_columns, with_columns
from payladder.operators.payouts import (
    COMPONENTS_BY_CATEGORY,
    CATEGORY_AMOUNT_COLUMNS,
    COMPONENT_COLUMNS,
)
from payladder.periods import PERIOD_KEYS
from payladder.plans import DEFAULT_PLAN, Plan
from payladder.plans.rules import case_by_role, get_main_measure
from payladder.relational.grouping import (
    first_per_group,
    union_by_name,
    top_n_per_group,
)
from payladder.relational.joins import lookup_join

PERIOD_LABEL = "concat('Q', quarter, ' ', year)"

_PEER_GROUP_KEYS = (*PERIOD_KEYS, "plan_type")


def consultant_bonus(results: DataFrame, consultant_id: str | None = None) -> DataFrame:
    """Return the latest result for each consultant, or only for ``consultant_id`` if given.

    Duplicates within a period resolve to the row with the highest bonus. An unknown ``consultant_id`` returns no rows.
    """
    predicate = (
        "consultant_id IS NOT NULL"
        if consultant_id is None
        else f"consultant_id = {literal(consultant_id)}"
    )
    order_by = "year DESC, quarter DESC, total_bonus DESC, plan_type NULLS LAST, consultant_name NULLS LAST"
    return first_per_group(results.filter(predicate), ["consultant_id"], order_by)


def bonus_breakdown(results: DataFrame) -> DataFrame:
    """Unpivot each result into eight component rows across three categories, keeping zero and null amounts."""
    stack_args = ", ".join(
        f"{literal(category)}, {literal(component)}, {column}"
        for category, components in COMPONENTS_BY_CATEGORY.items()
        for component, column in components.items()
    )
    return results.selectExpr(
        "consultant_id",
        "consultant_name",
        "plan_type",
        "total_bonus",
        f"{PERIOD_LABEL} AS period",
        f"stack({len(COMPONENT_COLUMNS)}, {stack_args}) AS (category, component, amount)",
    )


def plan_dashboard(results: DataFrame) -> DataFrame:
    """Aggregate headcount, bonus statistics, target attainment and efficiency by plan and period."""
    return results.groupBy(*_PEER_GROUP_KEYS).agg(
        *named_columns(
            consultant_count="count(*)",
            avg_bonus=_deterministic_mean("total_bonus"),
            max_bonus="max(total_bonus)",
            min_bonus="min(total_bonus)",
            avg_company_achievement=_deterministic_mean(
                "company_target_achievement_pct"
            ),
            avg_efficiency=f"coalesce({_deterministic_mean('project_hours_percentage')}, 0)",
        )
    )


def with_peer_averages(results: DataFrame) -> DataFrame:
    """Add peer group averages. A peer group is all rows with the same plan and period, including the current row.

    Uses an aggregate and join instead of a window, which would put all rows in a few large partitions.
    """
    peer_stats = results.groupBy(*_PEER_GROUP_KEYS).agg(
        *named_columns(
            peer_bonus=f"sum({to_money_decimal('total_bonus')})",
            paid_peers="count(total_bonus)",
            avg_project_hours=to_hours(
                safe_divide(
                    f"sum({to_wide_decimal(to_millis('project_hours'))})",
                    "count(project_hours)",
                )
            ),
            avg_individual_tcv=_deterministic_mean("individual_tcv"),
            total_consultants="count(*)",
        )
    )
    avg_bonus = safe_divide("peer_bonus", "paid_peers")
    return with_columns(
        lookup_join(results, peer_stats, _PEER_GROUP_KEYS, nulls_match=True),
        avg_total_bonus=avg_bonus,
        bonus_percentage=safe_divide("100 * total_bonus", avg_bonus),
        is_above_average=f"{to_money_decimal('total_bonus')} * paid_peers > peer_bonus",
    ).drop("peer_bonus", "paid_peers")


def compare_performance(results: DataFrame) -> DataFrame:
    """Compare each bonus with the average for its plan and period."""
    peer_columns = (
        "avg_total_bonus",
        "avg_project_hours",
        "avg_individual_tcv",
        "total_consultants",
    )
    consultant_columns = (
        "consultant_id",
        "consultant_name",
        "plan_type",
        "total_bonus",
    )
    return with_peer_averages(results).select(
        *PERIOD_KEYS,
        *consultant_columns,
        *peer_columns,
        "bonus_percentage",
        "is_above_average",
    )


def bonus_leaderboard(
    results: DataFrame, plan: Plan = DEFAULT_PLAN, size: int = 10
) -> DataFrame:
    """Return the top ``size`` consultants by bonus per role and period. Ties go to the higher main measure, then the lower ID."""
    valid_results = results.filter(
        f"consultant_id IS NOT NULL AND {case_by_role(plan, lambda _: 'true')}"
    )
    measure = case_by_role(plan, lambda role: get_main_measure(role).column)
    deduplicated = valid_results.groupBy(*_PEER_GROUP_KEYS, "consultant_id").agg(
        *named_columns(total_bonus="max(total_bonus)", main_measure=f"max({measure})")
    )
    ranked = top_n_per_group(
        deduplicated,
        _PEER_GROUP_KEYS,
        "total_bonus DESC, main_measure DESC, consultant_id",
        size,
        "place",
    )
    return ranked.selectExpr(
        *_PEER_GROUP_KEYS,
        "CAST(place AS BIGINT) AS place",
        "consultant_id",
        "total_bonus",
        "main_measure",
    )


def bonus_trend(results: DataFrame) -> DataFrame:
    """Compute each consultant's quarter-over-quarter bonus change, year-to-date total and rolling four-quarter total."""
    totals = results.groupBy("consultant_id", *PERIOD_KEYS).agg(
        *named_columns(paid=f"sum({to_money_decimal('total_bonus')})")
    )
    valid_totals = totals.filter("consultant_id IS NOT NULL AND paid IS NOT NULL")

    def sum_preceding_quarters(start_offset: int, end_offset: int) -> Sql:
        window_frame = (
            f"RANGE BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING"
        )
        return f"sum(paid) OVER (PARTITION BY consultant_id ORDER BY 4 * year + quarter {window_frame})"

    rolling_totals = with_columns(
        valid_totals,
        previous=sum_preceding_quarters(1, 1),
        last_four=sum_preceding_quarters(3, 0),
    )
    output_columns = named_columns(
        bonus=double("paid"),
        previous_bonus=double("previous"),
        bonus_change=double("paid - previous"),
        year_to_date=double(
            "sum(paid) OVER (PARTITION BY consultant_id, year ORDER BY quarter)"
        ),
        last_four_quarters=double("last_four"),
    )
    return rolling_totals.select("consultant_id", *PERIOD_KEYS, *output_columns)


def payout_cost_rollup(results: DataFrame) -> DataFrame:
    """Roll up category costs by plan, quarter, year and overall. Rows with a null total are counted but add no cost."""

    def sum_payable(amount: Sql) -> Sql:
        return f"sum({to_money_decimal(amount)}) FILTER (WHERE total_bonus IS NOT NULL)"

    count_exprs = {
        "result_rows": "count(*)",
        "unpayable_rows": "count_if(total_bonus IS NULL)",
    }
    amount_exprs = {
        CATEGORY_AMOUNT_COLUMNS[category]: sum_payable(" + ".join(components.values()))
        for category, components in COMPONENTS_BY_CATEGORY.items()
    }
    amount_exprs["total_amount"] = sum_payable("total_bonus")
    plan_totals = results.groupBy(*_PEER_GROUP_KEYS).agg(
        *named_columns(**count_exprs, **amount_exprs)
    )

    rollup_columns = named_columns(
        level="elt(bit_count(grouping_id()) + 1, 'plan', 'quarter', 'year', 'all')",
        **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
        **{name: double(f"coalesce(sum({name}), 0)") for name in amount_exprs},
    )
    # Add a placeholder row so the rollup emits a grand total even when the results table is empty.
    placeholder = results.sparkSession.sql("SELECT 0L AS result_rows")
    rolled_up = (
        union_by_name([plan_totals, placeholder])
        .rollup(*_PEER_GROUP_KEYS)
        .agg(*rollup_columns)
    )
    return rolled_up.filter("result_rows > 0 OR level = 'all'").select(
        "level", *_PEER_GROUP_KEYS, *count_exprs, *amount_exprs
    )


def bonus_percentiles(results: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate bonus percentiles per plan and period, using mergeable sketches with a rank error of 1 / ``accuracy``."""
    percentiles = (10, 50, 90, 99)
    quantile_literals = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    aggregated = results.groupBy(*_PEER_GROUP_KEYS).agg(
        *named_columns(
            result_rows="count(total_bonus)",
            found=f"percentile_approx(total_bonus, array({quantile_literals}), {accuracy:d})",
        )
    )
    return aggregated.filter("result_rows > 0").selectExpr(
        *_PEER_GROUP_KEYS,
        "result_rows",
        *(
            f"found[{index}] AS p{percentile}"
            for index, percentile in enumerate(percentiles)
        ),
    )


def _deterministic_mean(amount: Sql) -> Sql:
    """Build a mean expression that sums decimals, so the result does not depend on row order."""
    return safe_divide(f"sum({to_money_decimal(amount)})", f"count({amount})")

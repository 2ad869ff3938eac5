"""Tests that compare sketches with exact results and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import pytest

from payladder import Landing, Period, Warehouse
from payladder.functions.expressions import with_columns
from payladder.models import forecast, predictions
from payladder.models.classifier import NUM_FEATURES
from payladder.operators.delivery import project_headcount
from payladder.operators.insights import bonus_percentiles
from payladder.queries import advisor, delivery
from payladder.queries import predictions as predicted
from payladder.queries.statements import load_statement
from payladder.sources import crm
from payladder.sources.schemas import ASSIGNMENTS, DEAL_PAGES, DEALS, HOURS
from tests.building import (
    Q1,
    make_assignment,
    count_rows,
    make_deal,
    make_df,
    make_logged_hours,
    rows_of,
)
from tests.comparing import run_sql

QUANTILES = (0.1, 0.5, 0.9, 0.99)


def area_under_curve(scored_rows):
    """Return the ROC AUC: the probability that a positive example scores higher than a negative one."""
    negatives = sorted(score for label, score in scored_rows if label is False)
    positives = [score for label, score in scored_rows if label]
    assert len(negatives) + len(positives) >= 300
    assert all(0 <= score <= 1 for _, score in scored_rows)
    return fmean(
        (bisect_left(negatives, s) + bisect_right(negatives, s)) / 2 / len(negatives)
        for s in positives
    )


def approx_sorted_scores(scored_rows):
    return pytest.approx(sorted(row[-1] for row in scored_rows), abs=2e-9)


def test_bonus_percentiles_are_within_rank_error(spark, dirty_tables):
    bonuses_by_group = defaultdict(list)
    for row in run_sql(load_statement("quarterly_bonuses"), dirty_tables).to_pylist():
        if row["total_bonus"] is not None:
            bonuses_by_group[row["year"], row["quarter"], row["plan_type"]].append(
                row["total_bonus"]
            )

    actual = {
        row[:3]: row[3:]
        for row in rows_of(advisor.approx_bonus_percentiles(spark, dirty_tables))
    }

    assert actual.keys() == bonuses_by_group.keys()
    for group, (size, *percentiles) in actual.items():
        sorted_bonuses = sorted(bonuses_by_group[group])
        rank_tolerance = 0.01 * size + 1
        assert size == len(sorted_bonuses)
        for quantile, value in zip(QUANTILES, percentiles, strict=True):
            assert value in sorted_bonuses
            assert (
                bisect_left(sorted_bonuses, value) + 1 - rank_tolerance
                <= quantile * size
                <= bisect_right(sorted_bonuses, value) + rank_tolerance
            )


def test_approx_headcounts_are_within_tolerance(spark, dirty_tables):
    consultants_by_group = defaultdict(list)
    for row in rows_of(
        Warehouse(spark, dirty_tables).read(HOURS),
        "project_id",
        "year",
        "quarter",
        "consultant_id",
    ):
        if None not in row:
            project_id, year, quarter, consultant_id = row
            for level in (
                ("quarter", year, quarter),
                ("year", year, None),
                ("all", None, None),
            ):
                consultants_by_group[project_id, *level].append(consultant_id)

    actual = {
        row[:4]: row[4:]
        for row in rows_of(delivery.approx_project_headcount(spark, dirty_tables))
    }

    assert actual == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.02))
        for key, ids in consultants_by_group.items()
    }


def test_sketches_remain_accurate_on_large_groups(spark):
    size = 200_000
    bonuses_df = spark.range(1, size + 1, numPartitions=8).selectExpr(
        "2025L AS year",
        "1L AS quarter",
        "'Sales' AS plan_type",
        "double(id) AS total_bonus",
        "id",
    )
    hours_df = with_columns(
        bonuses_df,
        project_id="'P'",
        consultant_id="string(id DIV 2)",
        quarter="1 + id % 2",
    )

    (percentiles,) = rows_of(bonus_percentiles(bonuses_df), "p10", "p50", "p90", "p99")
    headcounts = [
        count for (count,) in rows_of(project_headcount(hours_df), "headcount")
    ]

    assert percentiles == pytest.approx(
        [quantile * size for quantile in QUANTILES], abs=0.002 * size
    )
    assert headcounts == pytest.approx([size / 2] * 4, rel=0.03)


def test_predicts_late_projects_without_target_leakage(spark, tables):
    scored_rows = rows_of(
        predicted.predict_late_projects(spark, tables), "is_late", "late_probability"
    )
    masked_df = with_columns(
        Warehouse(spark, tables).read(ASSIGNMENTS).repartition(3),
        actual_end_date="IF(year < 2025, actual_end_date, NULL)",
        project_status="IF(year < 2025, project_status, 'Active')",
    )

    rescored_rows = rows_of(predictions.predict_late_projects(masked_df, 2025))

    assert area_under_curve(scored_rows) >= 0.75
    assert sorted(row[-1] for row in rescored_rows) == approx_sorted_scores(scored_rows)


def test_predicts_deal_wins_without_target_leakage(spark, tables):
    scored_rows = rows_of(
        predicted.predict_deal_win(spark, tables), "is_won", "win_probability"
    )
    masked_df = with_columns(
        crm.parse_deal_records(Landing(spark, tables).read(DEAL_PAGES)),
        dealstage="IF(closedate < '2025-05-01', dealstage, 'proposal')",
        hs_deal_stage_probability="'0.5'",
    )

    rescored_rows = rows_of(predictions.predict_deal_win(masked_df, date(2025, 5, 1)))

    assert area_under_curve(scored_rows) >= 0.67
    assert sorted(row[-1] for row in rescored_rows) == approx_sorted_scores(scored_rows)


def test_recurring_flag_model_outperforms_keyword_baseline(spark, tables):
    flags = rows_of(
        predicted.learn_recurring_flag(spark, tables),
        "stored_flag",
        "predicted_flag",
        "keyword_flag",
    )
    labeled_rows = [row for row in flags if row[0] is not None]

    model_accuracy, keyword_accuracy = (
        fmean(row[0] == row[column] for row in labeled_rows) for column in (1, 2)
    )

    assert len(labeled_rows) >= 300
    assert model_accuracy >= 0.94 > keyword_accuracy


def test_falls_back_to_base_rate_when_training_data_is_missing_a_class(spark):
    assignments_df = make_df(
        spark, ASSIGNMENTS.schema, [make_assignment(None, None)] * 2
    )
    deals_df = make_df(
        spark,
        DEALS.schema,
        [
            make_deal("old", "C", 1, year=2024),
            make_deal("new", "C", None, deal_name=""),
        ],
    )

    assert count_rows(predictions.predict_late_projects(assignments_df, 2025)) == {
        (None, None, 2025, 2, None, 0.5): 2
    }
    assert rows_of(predictions.learn_recurring_flag(deals_df, 2025)) == [
        ("new", "", False, False, 1 / 3, False)
    ]


def test_forecast_outperforms_mean_baseline(spark, tables):
    hours = rows_of(
        predicted.forecast_quarter_hours(spark, tables),
        "actual_hours",
        "predicted_hours",
    )
    mean = fmean(actual for actual, _ in hours)
    mae = fmean(abs(actual - prediction) for actual, prediction in hours)

    assert len(hours) >= 100
    assert mae <= 0.4 * fmean(abs(actual - mean) for actual, _ in hours)


def test_forecast_uses_only_prior_periods_and_early_weeks(spark):
    def make_weekly_hours(consultant_id, hours, week_start, **period):
        return make_logged_hours(
            "P",
            consultant_id,
            hours,
            week_start_date=week_start and date.fromisoformat(week_start),
            **{**Q1, **period},
        )

    history = [
        make_weekly_hours("A", 10, "2024-01-08", year=2024),
        make_weekly_hours("A", 20, "2024-03-04", year=2024),
    ]
    history += [
        make_weekly_hours("A", 99, "2024-01-08", year=2024, quarter=7),
        make_weekly_hours("A", 99, "2025-04-07", quarter=2),
    ]
    current = [
        make_weekly_hours("A", 6, "2025-02-10"),
        make_weekly_hours("A", 500, "2025-02-17"),
        make_weekly_hours("A", 1, None),
    ]
    current += [
        make_weekly_hours("B", -6, "2025-01-06"),
        make_weekly_hours("C", None, "2025-01-06"),
        make_weekly_hours("UNKNOWN", 1, "2025-01-06"),
    ]

    def run_forecast(rows):
        return count_rows(
            forecast.forecast_quarter_hours(
                make_df(spark, HOURS.schema, rows), Period(2025, 1)
            )
        )

    assert run_forecast(history + current) == Counter(
        [("A", 6, 507, 18), ("B", -6, -6, 0), ("C", 0, 0, 0)]
    )
    assert ("A", 6, 507, 13) in run_forecast(current)


def test_late_project_model_uses_consultant_history_at_high_cardinality(spark):
    # Every other consultant is always late, and there are twice as many consultants as model features.
    synthetic_df = spark.range(3 * 2 * NUM_FEATURES).selectExpr(
        "CAST(id AS STRING) AS project_id",
        "CAST(id DIV 3 AS STRING) AS consultant_id",
        "2023 + id % 3 AS year",
        "DATE '2025-01-01' AS planned_end_date",
        "date_add(DATE '2025-01-01', CAST(id DIV 3 % 2 AS INT)) AS actual_end_date",
    )
    assignments_df = make_df(spark, ASSIGNMENTS.schema, []).unionByName(
        synthetic_df, allowMissingColumns=True
    )

    scored_df = predictions.predict_late_projects(assignments_df, 2025)

    assert scored_df.filter("is_late <> (late_probability > 0.5)").isEmpty()

"""Classifiers that predict late assignments, deal wins and recurring business."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from payladder.functions.expressions import (
    Sql,
    all_not_null,
    case_when,
    literal,
    named_columns,
    with_columns,
)
from payladder.functions.parsing import parse_local_date
from payladder.models.classifier import (
    log2_bucket,
    build_features,
    fit_predict_probability,
)
from payladder.operators.deals import IS_LOST, IS_WON, get_latest_deals, flag_recurring
from payladder.periods import PERIOD_KEYS
from payladder.relational.joins import lookup_join
from payladder.sources.scratch import materialize

_NUM_FOLDS = 5


def predict_late_projects(assignments: DataFrame, from_year: int) -> DataFrame:
    """Predict the probability that each assignment from ``from_year`` onward ends late, training on prior years.

    Features are limited to what is known once work has started: the consultant's historical late rate,
    project name, planned hours, planned duration and start delay.
    """
    labeled = with_columns(assignments, is_late="actual_end_date > planned_end_date")
    assignment_features = build_features(
        "project_name",
        size=log2_bucket("assigned_sow_hours"),
        planned_weeks="datediff(planned_end_date, planned_start_date) DIV 7",
        start_delay="datediff(actual_start_date, planned_start_date) DIV 3",
    )
    # Thermometer-encode the rate in steps of 0.1, so a rate outside the training range scores like the nearest seen.
    late_rate_features = "transform(sequence(0, floor(10 * late_rate)), tenths -> concat('record>=', tenths))"
    featurized = with_columns(
        _with_late_rate(labeled, f"year < {from_year:d}"),
        traits=f"concat({assignment_features}, {late_rate_features})",
    )
    train_df = featurized.filter(f"year < {from_year:d}")
    scoring_df = featurized.filter(f"year >= {from_year:d}")
    predictions = fit_predict_probability(
        train_df, scoring_df, "is_late", "late_probability"
    )
    return predictions.select(
        "project_id", "consultant_id", *PERIOD_KEYS, "is_late", "late_probability"
    )


def predict_deal_win(records: DataFrame, from_date: date) -> DataFrame:
    """Predict the win probability of deals closing on or after ``from_date``, training on earlier won and lost deals.

    Features are derived from the lead source, amount and name. The stage and the CRM's own probability
    are excluded to avoid target leakage.
    """
    dated_deals = get_latest_deals(records).filter("closed_at IS NOT NULL")
    model_columns = named_columns(
        recent=f"{parse_local_date('closedate')} >= {literal(from_date)}",
        is_won=case_when([(IS_WON, "true"), (IS_LOST, "false")]),
        traits=build_features(
            "dealname",
            source="hs_analytics_source",
            size=log2_bucket("deal_amount"),
            recurring=flag_recurring("dealname"),
        ),
    )
    featurized = materialize(dated_deals.select("deal_id", *model_columns))
    predictions = fit_predict_probability(
        featurized.filter("NOT recent"),
        featurized.filter("recent"),
        "is_won",
        "win_probability",
    )
    return predictions.select("deal_id", "is_won", "win_probability")


def learn_recurring_flag(deals: DataFrame, from_year: int) -> DataFrame:
    """Predict the recurring flag from the name of each deal from ``from_year`` onward, alongside the keyword flag.

    The model is trained on the manually maintained flags of earlier deals, so it picks up terms that the
    keyword rule misses ('retainer') or misclassifies ('non-recurring').
    """
    named_deals = (
        deals.filter(all_not_null(["deal_id", "deal_name", "year"]))
        .groupBy("deal_id")
        .agg(
            *named_columns(
                deal_name="min(deal_name)",
                year="max(year)",
                stored_flag="bool_or(is_recurring_business)",
            )
        )
    )
    featurized = with_columns(
        materialize(named_deals), traits=build_features("deal_name")
    )
    train_df = featurized.filter(f"year < {from_year:d}")
    scoring_df = featurized.filter(f"year >= {from_year:d}")
    return fit_predict_probability(
        train_df, scoring_df, "stored_flag", "recurring_probability"
    ).selectExpr(
        "deal_id",
        "deal_name",
        "stored_flag",
        f"{flag_recurring('deal_name')} AS keyword_flag",
        "recurring_probability",
        "recurring_probability >= 0.5 AS predicted_flag",
    )


def _with_late_rate(assignments: DataFrame, is_training_row: Sql) -> DataFrame:
    """Add ``late_rate``: the smoothed fraction of the consultant's training assignments that ended late.

    Unlike one weight per consultant, this target encoding scales to any roster size. Training rows are encoded
    out-of-fold, with folds assigned by project, so that a row's own label does not leak into its features.
    """
    with_folds = with_columns(
        assignments,
        fold=f"IF({is_training_row}, pmod(xxhash64(project_id), {_NUM_FOLDS}), {_NUM_FOLDS})",
    )
    out_of_fold_rates = ", ".join(
        f"(count_if(is_late AND fold <> {fold}) + 2) / (count(IF(fold = {fold}, NULL, is_late)) + 4)"
        for fold in range(_NUM_FOLDS + 1)
    )
    consultant_rates = (
        with_folds.filter(is_training_row)
        .groupBy("consultant_id")
        .agg(*named_columns(rates=f"array({out_of_fold_rates})"))
    )
    return with_columns(
        lookup_join(with_folds, consultant_rates, ["consultant_id"]),
        late_rate="nvl(rates[fold], 0.5)",
    )

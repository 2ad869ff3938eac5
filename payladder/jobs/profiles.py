"""Export each consultant's advisor profile as a JSON document that a front end can serve directly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StructType

from payladder.functions.exact import double, to_money_decimal
from payladder.functions.expressions import Sql, literal, named_columns
from payladder.jobs.calculation import report_with_stored_plans
from payladder.operators.advice import with_standing
from payladder.operators.insights import PERIOD_LABEL, consultant_bonus
from payladder.operators.payouts import COMPONENTS_BY_CATEGORY, CATEGORY_AMOUNT_COLUMNS
from payladder.plans import Plan
from payladder.sources import Warehouse
from payladder.sources.landing import TIMESTAMP_MICROS_FORMAT
from payladder.sources.schemas import NUMBER, RESULTS, TEXT, columns

PROFILE_SCHEMA = StructType(
    [
        *RESULTS.schema,
        *columns(
            period=TEXT,
            breakdown=MapType(TEXT, MapType(TEXT, NUMBER)),
            recommendations=ArrayType(TEXT),
        ),
    ]
)

_PROFILES_DIR = "advisor_profiles"


def export_advisor_profiles(
    warehouse: Warehouse, output_dir: str, plan: Plan | None = None
) -> None:
    """Write each consultant's latest stored result, breakdown and recommendations to ``<output_dir>/advisor_profiles``.

    The output is JSON Lines and overwrites any previous export. Recommendations use the plan that each result was
    calculated with, unless ``plan`` overrides it.
    """
    profile_columns = named_columns(
        period=PERIOD_LABEL,
        breakdown=_build_map_expr(
            {
                category: _build_map_expr(components)
                for category, components in COMPONENTS_BY_CATEGORY.items()
            }
        ),
        recommendations="IF(recommendation IS NULL, array(), array(recommendation))",
    )
    snapshot = warehouse.as_of()
    latest_results = consultant_bonus(snapshot.read(RESULTS))
    enriched_results = (
        with_standing(latest_results, plan)
        if plan
        else report_with_stored_plans(snapshot, latest_results, with_standing)
    )
    profiles = enriched_results.select(*RESULTS.schema.names, *profile_columns)
    profiles.write.json(
        f"{output_dir}/{_PROFILES_DIR}",
        mode="overwrite",
        ignoreNullFields=False,
        timestampFormat=TIMESTAMP_MICROS_FORMAT,
    )


def read_advisor_profiles(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.json(
        f"{output_dir}/{_PROFILES_DIR}", PROFILE_SCHEMA, mode="FAILFAST"
    )


def summarize_profiles(profiles: DataFrame) -> DataFrame:
    """Sum each profile's nested breakdown into its three category totals, to validate the export."""
    category_totals = {
        CATEGORY_AMOUNT_COLUMNS[category]: double(
            " + ".join(
                to_money_decimal(f"breakdown[{literal(category)}][{literal(name)}]")
                for name in components
            )
        )
        for category, components in COMPONENTS_BY_CATEGORY.items()
    }
    summary_columns = named_columns(
        **category_totals,
        recommendation_count="CAST(array_size(recommendations) AS BIGINT)",
    )
    return profiles.select(
        "consultant_id",
        "consultant_name",
        "plan_type",
        "period",
        "total_bonus",
        *summary_columns,
    )


def _build_map_expr(entries: Mapping[str, Sql]) -> Sql:
    pairs = ", ".join(f"{literal(key)}, {value}" for key, value in entries.items())
    return f"map({pairs})"

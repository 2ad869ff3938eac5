"""A streaming view of the company's satisfaction score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from payladder.operators.measures import company_satisfaction
from payladder.plans import DEFAULT_PLAN, Plan
from payladder.sources import Landing, Warehouse
from payladder.sources.schemas import FLAG, INTEGER, NUMBER, SURVEYS, TableSpec, columns
from payladder.streaming.runner import (
    CATCH_UP,
    Schedule,
    start,
    get_state_dir,
    with_session_config,
)

SATISFACTION_SCORES = TableSpec(
    "live_satisfaction_scores",
    columns(
        year=INTEGER,
        quarter=INTEGER,
        response_count=INTEGER,
        rated_count=INTEGER,
        avg_stars=NUMBER,
        bonus_achieved=FLAG,
    ),
)

# Use few shuffle partitions: the state is one row per period, and every batch commits one state store per partition.
_SMALL_STATE_CONFIG = {"spark.sql.shuffle.partitions": "4"}


def stream_satisfaction_score(
    landing: Landing,
    warehouse: Warehouse,
    schedule: Schedule = CATCH_UP,
    plan: Plan = DEFAULT_PLAN,
) -> StreamingQuery:
    """Update each period's score as new ratings arrive in files with the satisfaction table's schema."""

    def process_batch(scores: DataFrame, _: int) -> None:
        warehouse.table(SATISFACTION_SCORES).replace(scores)

    ratings = with_session_config(landing, _SMALL_STATE_CONFIG).stream(
        SURVEYS, schedule.files_per_batch
    )
    scores = company_satisfaction(ratings, plan)
    return start(
        scores,
        process_batch,
        get_state_dir(warehouse, "satisfaction_score"),
        schedule,
        "complete",
    )

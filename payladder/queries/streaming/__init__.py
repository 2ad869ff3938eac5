"""Dry runs of the streaming jobs: each streams all landed files into a sandbox and returns the final table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from payladder.periods import PERIOD_KEYS
from payladder.sources import Landing, Warehouse
from payladder.sources.schemas import ASSIGNMENTS, TableSpec
from payladder.streaming import Schedule, deals, hours, satisfaction


def stream_weekly_hours(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return each consultant's weekly hours, updated incrementally for late, duplicate and edited time entries."""
    return _run_stream_to_completion(
        hours.stream_weekly_hours, hours.WEEKLY_HOURS, spark, location, files_per_batch
    ).drop(*PERIOD_KEYS)


def stream_sow_alerts(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the assignments that exceed their statement of work, updated as hours are logged and corrected."""
    return _run_stream_to_completion(
        hours.stream_sow_alerts, hours.SOW_ALERTS, spark, location, files_per_batch
    ).drop(*PERIOD_KEYS)


def stream_company_booking(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return each period's booking total and bonus level, updated as deals are won, repriced or later lost."""
    return _run_stream_to_completion(
        deals.stream_company_booking,
        deals.COMPANY_BOOKING,
        spark,
        location,
        files_per_batch,
    )


def stream_deal_collaborators(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Join won deals to the collaborator details that arrive up to one day later."""
    return _run_stream_to_completion(
        deals.stream_deal_collaborators,
        deals.DEAL_COLLABORATORS,
        spark,
        location,
        files_per_batch,
    )


def stream_satisfaction_score(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return each period's satisfaction score and bonus eligibility, updated as ratings arrive."""
    job = satisfaction.stream_satisfaction_score
    table = satisfaction.SATISFACTION_SCORES
    return _run_stream_to_completion(job, table, spark, location, files_per_batch)


def _run_stream_to_completion(
    job: Callable[[Landing, Warehouse, Schedule], StreamingQuery],
    table: TableSpec,
    spark: SparkSession,
    location: str,
    files_per_batch: int | None,
) -> DataFrame:
    sandbox = Warehouse(spark, location).sandbox(borrow=[ASSIGNMENTS])
    job(Landing(spark, location), sandbox, Schedule(files_per_batch)).awaitTermination()
    return sandbox.table(table).read_or_empty()

"""Shared helpers for streaming jobs: triggers, checkpoints and state store configuration."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from payladder.sources import Landing, Warehouse


@dataclass(frozen=True)
class Schedule:
    """Trigger settings. A job processes all available data and stops, unless ``every`` is set (e.g. '5 minutes')."""

    files_per_batch: int | None = None
    every: str | None = None


CATCH_UP = Schedule()


def get_state_dir(warehouse: Warehouse, job: str) -> str:
    """Return the directory for a job's checkpoint and state tables. Keep or reset it together with the job's output."""
    return f"{warehouse.location}/_streams/{job}"


def with_session_config(landing: Landing, overrides: Mapping[str, str]) -> Landing:
    """Return ``landing`` on a new session with the current config plus ``overrides``, isolated from other streams."""
    session = landing.spark.newSession()
    for key, value in landing.spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return Landing(session, landing.location)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    state_dir: str,
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    trigger = (
        {"processingTime": schedule.every} if schedule.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{state_dir}/checkpoint").start()

"""Parsing and filtering for the time tracker's paginated feed of time entries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from payladder.functions.expressions import between, literal, named_columns
from payladder.functions.parsing import parse_integer
from payladder.sources.documents import explode_records, with_parsed_json

_PAGE_SCHEMA = """
    data ARRAY<STRUCT<
        id STRING, time STRING, start STRING, user STRUCT<email STRING>, task STRUCT<name STRING>, description STRING
    >>
"""


def parse_time_entries(
    raw_pages: DataFrame, *, with_description: bool = False
) -> DataFrame:
    """Parse raw pages into one row per time entry and one per unreadable page. Malformed numbers become null."""
    pages = with_parsed_json(raw_pages, "page", "body", _PAGE_SCHEMA)
    records = explode_records(
        pages,
        "page.data",
        readable="page IS NOT NULL",
        body="body",
        reason="unreadable_page",
    )
    fields = named_columns(
        entry_id="record.id",
        started_at=f"timestamp_millis({parse_integer('record.start')})",
        duration_ms=parse_integer("record.time"),
        email="record.user.email",
        task_name="record.task.name",
        has_user="record.user IS NOT NULL",
        has_task="record.task IS NOT NULL",
    )
    if with_description:
        fields += named_columns(description="record.description")
    return records.select("page_id", "position", *fields, "fetched_at", "reason", "raw")


def filter_by_start_time(
    records: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    assignee: str | None = None,
) -> DataFrame:
    """Return the entries that start within the inclusive bounds, optionally filtered by exact ``assignee`` email."""
    in_range = records.filter(
        f"started_at IS NOT NULL AND {between('started_at', start, end)}"
    )
    return (
        in_range
        if assignee is None
        else in_range.filter(f"email = {literal(assignee)}")
    )

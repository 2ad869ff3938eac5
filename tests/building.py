"""Builders for small test inputs. All people, deals, emails and malformed pages in the tests are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payladder.sources.schemas import (
    FEEDS,
    IDENTITIES,
    INPUT_TABLES,
    PROJECT_RULES,
    FeedSpec,
    TableSpec,
)

Q1 = {"year": 2025, "quarter": 1}
Q2 = {"year": 2025, "quarter": 2}
HOUR_MS = 3_600_000

_BASE_FETCHED_AT = datetime(2025, 6, 1, tzinfo=UTC)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_input_files(
    path: Path, rows_by_spec: Mapping[TableSpec | FeedSpec, Iterable[Mapping | tuple]]
) -> str:
    """Write all input tables, lookups and feeds as Parquet files; those not in ``rows_by_spec`` are empty."""
    path.mkdir(exist_ok=True)
    for spec in (*INPUT_TABLES, IDENTITIES, PROJECT_RULES, *FEEDS):
        pq.write_table(
            _to_arrow_table(spec.schema, rows_by_spec.get(spec, [])),
            path / f"{spec.name}.parquet",
        )
    return str(path)


def rows_of(rows: DataFrame, *columns: str) -> list[tuple]:
    table = (rows.select(*columns) if columns else rows).toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def count_rows(rows: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, for comparisons that ignore order but not duplicates."""
    return Counter(rows_of(rows, *columns))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def make_consultant(
    consultant_id: str | None, plan_type: str | None, **overrides
) -> dict:
    fields = {
        "consultant_id": consultant_id,
        "consultant_name": f"Name {consultant_id}",
        "plan_type": plan_type,
    }
    return {**fields, "eligible_for_comp": True, "active": True, **overrides}


def make_deal(
    deal_id: str, consultant_id: str, amount: float | None, **overrides
) -> dict:
    fields = {
        "deal_id": deal_id,
        "consultant_id": consultant_id,
        "deal_name": f"Deal {deal_id}",
        "deal_amount": amount,
    }
    return {
        **fields,
        "participation_type": "Owner",
        "is_recurring_business": False,
        **Q2,
        **overrides,
    }


def make_assignment(project_id: str, consultant_id: str, **overrides) -> dict:
    return {"project_id": project_id, "consultant_id": consultant_id, **Q2, **overrides}


def make_logged_hours(
    project_id: str, consultant_id: str, hours: float | None, **overrides
) -> dict:
    return {
        "project_id": project_id,
        "consultant_id": consultant_id,
        "logged_hours": hours,
        **Q2,
        **overrides,
    }


def page(number: int, body: object, **overrides) -> dict:
    """Build a raw API page fetched ``number`` hours into June. Bodies other than str or None are JSON-encoded."""
    ids = {"page_id": number, "request_id": number, "pull_id": 1}
    return {
        **ids,
        "fetched_at": _BASE_FETCHED_AT + timedelta(hours=number),
        "body": _serialize_body(body),
        **overrides,
    }


def make_deal_page(number: int, *records: dict, **overrides) -> dict:
    return page(number, {"results": records}, **overrides)


def deal_record(deal_id: str | None, amount: object = "1000", **properties) -> dict:
    defaults = {
        "dealname": "Audit",
        "closedate": "2025-05-05T10:00:00Z",
        "dealstage": "closedwon",
        "hubspot_owner_id": "7",
    }
    return {"id": deal_id, "properties": {**defaults, "amount": amount, **properties}}


def make_deal_detail(
    number: int, deal_id: str, collaborators: str | None, **overrides
) -> dict:
    return page(
        number,
        {"id": deal_id, "properties": {"deal_collaborators": collaborators}},
        **overrides,
    )


def time_page(number: int, *entries: dict) -> dict:
    return page(number, {"data": entries})


def make_time_entry(
    entry_id: str | None,
    hours: float = 1,
    at: str = "2025-06-25T09:00:00Z",
    **overrides,
) -> dict:
    timing = {
        "time": str(round(hours * HOUR_MS)),
        "start": str(round(datetime.fromisoformat(at).timestamp() * 1000)),
    }
    return {
        "id": entry_id,
        **timing,
        "user": {"email": "ana@firm.example"},
        "task": {"name": "Atlas review"},
        **overrides,
    }


def make_survey_pull(
    number: int,
    *responses: dict,
    titles=("Nombre del Proyecto", "Cliente", "Calificación General"),
    **overrides,
):
    """Build a raw survey pull for a form with question IDs q0, q1 and so on."""
    items = [
        {"title": title, "questionItem": {"question": {"questionId": f"q{i}"}}}
        for i, title in enumerate(titles)
    ]
    bodies = {
        "form_body": _serialize_body({"items": items}),
        "responses_body": _serialize_body({"responses": responses}),
    }
    return {
        **page(number, None),
        "pull_id": number,
        "form_id": "form",
        **bodies,
        **overrides,
    }


def make_survey_response(
    response_id: str | None, *answer_texts: str, **overrides
) -> dict:
    answers = {
        f"q{i}": {"textAnswers": {"answers": [{"value": text}]}}
        for i, text in enumerate(answer_texts)
    }
    return {
        "responseId": response_id,
        "lastSubmittedTime": "2025-05-05T10:00:00Z",
        "answers": answers,
        **overrides,
    }


LOOKUPS = {
    IDENTITIES: [
        ("7", "SELLER"),
        ("8", "HELPER"),
        ("ana@firm.example", "ANA"),
        ("ana@home.example", "ANA"),
    ],
    PROJECT_RULES: [(1, "time", "Atlas", "ATLAS"), (2, "survey", "Atlas", "ATLAS")],
}


def _serialize_body(body: object) -> str | None:
    return body if body is None or isinstance(body, str) else json.dumps(body)


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))

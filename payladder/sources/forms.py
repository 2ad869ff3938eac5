"""Parsers for the forms feed. Each pull is a full snapshot of a form's definition and its responses to date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payladder.functions.expressions import Sql, named_columns, with_columns
from payladder.functions.parsing import parse_timestamp
from payladder.relational.grouping import first_per_group
from payladder.sources.documents import explode_records, with_parsed_json

_FORM_SCHEMA = "items ARRAY<STRUCT<title STRING, questionItem STRUCT<question STRUCT<questionId STRING>>>>"
_RESPONSES_SCHEMA = """
    responses ARRAY<STRUCT<responseId STRING, lastSubmittedTime STRING, answers MAP<STRING, STRUCT<
        textAnswers STRUCT<answers ARRAY<STRUCT<value STRING>>>,
        scaleAnswer STRUCT<answer STRING>,
        choiceAnswers STRUCT<answers ARRAY<STRUCT<value STRING>>>
    >>>>
"""
_LATEST_FIRST = "fetched_at DESC, pull_id DESC"


def question_id(item: Sql) -> Sql:
    """Return an expression for the item's question ID. It is null for headings, page breaks and other non-questions."""
    return f"{item}.questionItem.question.questionId"


def get_form_questions(pulls_df: DataFrame) -> DataFrame:
    """Return the questions in each form's latest parseable definition. ``position`` is the index among all form items."""
    definitions_df = with_parsed_json(
        pulls_df, "form", "form_body", _FORM_SCHEMA
    ).filter("form IS NOT NULL")
    items_df = first_per_group(definitions_df, ["form_id"], _LATEST_FIRST).selectExpr(
        "form_id", "posexplode(form.items) AS (position, item)"
    )
    return items_df.select(
        "form_id",
        *named_columns(
            position="CAST(position AS BIGINT)",
            question_id=question_id("item"),
            title="item.title",
        ),
    ).filter("question_id IS NOT NULL")


def parse_all_responses(pulls_df: DataFrame) -> DataFrame:
    """Return one row per response in every pull, plus one per pull whose responses are unparseable."""
    return explode_responses(
        with_columns(
            _with_parsed_responses(pulls_df),
            readable="replies IS NOT NULL",
            body="responses_body",
        )
    )


def parse_pulls(pulls_df: DataFrame) -> DataFrame:
    """Parse each pull into ``form`` and ``replies``. If either fails, ``readable`` is false and ``body`` keeps the raw text."""
    parsed_df = with_columns(
        _with_parsed_responses(
            with_parsed_json(pulls_df, "form", "form_body", _FORM_SCHEMA)
        ),
        readable="form IS NOT NULL AND replies IS NOT NULL",
    )
    parsed_df = with_columns(
        parsed_df, body="IF(readable, NULL, to_json(struct(form_body, responses_body)))"
    )
    return parsed_df.drop("form_body", "responses_body")


def get_current_pulls(pulls_df: DataFrame) -> DataFrame:
    """Return each form's latest pull in which both bodies parse, plus every unparseable pull for quarantine."""
    return first_per_group(
        parse_pulls(pulls_df), ["form_id", "IF(readable, NULL, pull_id)"], _LATEST_FIRST
    )


def explode_responses(parsed_pulls_df: DataFrame) -> DataFrame:
    records_df = explode_records(
        parsed_pulls_df,
        "replies.responses",
        readable="readable",
        body="body",
        reason="unreadable_pull",
    )
    return with_columns(
        records_df,
        response_id="record.responseId",
        submitted_at=parse_timestamp("record.lastSubmittedTime"),
        answer_count="CAST(coalesce(array_size(array_distinct(map_keys(record.answers))), 0) AS BIGINT)",
    )


def _with_parsed_responses(pulls_df: DataFrame) -> DataFrame:
    return with_parsed_json(pulls_df, "replies", "responses_body", _RESPONSES_SCHEMA)

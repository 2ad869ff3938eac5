"""Transform form responses into satisfaction table rows and attribute ratings to consultants."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from payladder.functions.dates import period_columns
from payladder.functions.exact import safe_divide
from payladder.functions.expressions import (
    Sql,
    all_not_null,
    case_when,
    first_matching_label,
    literal,
    named_columns,
    with_columns,
    with_columns_no_pushdown,
)
from payladder.functions.parsing import parse_integer, parse_local_date
from payladder.operators.matching import SURVEY_FEED, match_project
from payladder.operators.measures import company_satisfaction
from payladder.periods import PERIOD_KEYS
from payladder.plans import DEFAULT_PLAN, Plan
from payladder.plans.rules import meets_satisfaction_target
from payladder.relational.joins import lookup_join
from payladder.sources import forms
from payladder.sources.documents import filter_parsed_records
from payladder.sources.schemas import SURVEYS

# Identifies satisfaction table rows that were loaded from a form.
SATISFACTION_ID_PREFIX = "SAT_"


class QuestionLabels(NamedTuple):
    """Question title substrings that identify each field. Matching is case-insensitive but accent-sensitive."""

    project: str
    client: str
    stars: str


DEFAULT_LABELS = QuestionLabels(
    project="Nombre del Proyecto", client="Cliente", stars="Calificación General"
)

_FIELDS = QuestionLabels._fields

# Defaults for unanswered fields. A missing rating loads as zero stars, which lowers the company's score.
_DEFAULT_ANSWERS = {"project": "", "client": "", "stars": "0"}

# Answer kinds in order of precedence, each mapped to its struct field and the path to its value.
_ANSWER_KINDS = {
    "text": ("textAnswers", "get({}.answers, 0).value"),
    "scale": ("scaleAnswer", "{}.answer"),
    "choice": ("choiceAnswers", "get({}.answers, 0).value"),
}


def validate_responses(
    pulls: DataFrame, labels: QuestionLabels = DEFAULT_LABELS
) -> DataFrame:
    """Return the responses from each form's current pull, with a rejection ``reason`` on those that cannot be loaded.

    ``project``, ``client`` and ``stars`` are structs of the source question ID, the answer kind and the
    answer value. Only the first question in a form that matches a label is used, even if it is unanswered.
    """
    return validate_parsed_pulls(forms.get_current_pulls(pulls), labels)


def validate_parsed_pulls(
    parsed_pulls: DataFrame, labels: QuestionLabels = DEFAULT_LABELS
) -> DataFrame:
    """Like ``validate_responses``, but for pulls that have already been parsed and selected."""
    question_exprs = {
        f"{field}_question": _find_question_id(label)
        for field, label in labels._asdict().items()
    }
    answer_exprs = {
        f"{field}_answer": f"try_element_at(record.answers, {field}_question)"
        for field in _FIELDS
    }
    responses = forms.explode_responses(with_columns(parsed_pulls, **question_exprs))
    field_exprs = {field: _extract_field(field) for field in _FIELDS}
    typed_responses = with_columns(
        with_columns_no_pushdown(
            with_columns(responses, **answer_exprs), **field_exprs
        ),
        satisfaction_stars=parse_integer("stars.answer_value"),
        survey_date=parse_local_date("record.lastSubmittedTime"),
    )
    rejection_reason = first_matching_label(
        missing_id="response_id IS NULL",
        bad_time="submitted_at IS NULL",
        empty_answer=" OR ".join(f"{field}.answer_value IS NULL" for field in _FIELDS),
        bad_rating="satisfaction_stars IS NULL",
    )
    lineage_cols = ("pull_id", "form_id", "fetched_at", "position", "response_id")
    return typed_responses.selectExpr(
        *lineage_cols,
        *_FIELDS,
        "satisfaction_stars",
        "survey_date",
        f"coalesce(reason, {rejection_reason}) AS reason",
        "raw",
    )


def extract_answers(validated_responses: DataFrame) -> DataFrame:
    """Unpivot each parsed response, valid or not, into three rows showing the source of each field's value."""
    stack_args = ", ".join(f"{literal(field)}, {field}" for field in _FIELDS)
    unpivoted = filter_parsed_records(validated_responses).selectExpr(
        "*", f"stack({len(_FIELDS)}, {stack_args}) AS (field, answer)"
    )
    return unpivoted.select("form_id", "position", "field", "response_id", "answer.*")


def normalize_surveys(
    validated_responses: DataFrame, rules: DataFrame, *, with_form: bool = False
) -> DataFrame:
    """Return one satisfaction table row per valid response. Star ratings are not range-checked.

    Loads set ``with_form`` to include ``form_id``, so a later refresh can distinguish a form's rows from manual ones.
    """
    extra_cols = ["form_id"] if with_form else []
    valid_responses = with_columns(
        validated_responses.filter("reason IS NULL"),
        satisfaction_id=f"concat({literal(SATISFACTION_ID_PREFIX)}, response_id)",
        client_name="client.answer_value",
        project_name="project.answer_value",
        **period_columns("survey_date"),
    )
    return match_project(valid_responses, "project_name", rules, SURVEY_FEED).select(
        *SURVEYS.schema.names, *extra_cols
    )


def consultant_satisfaction(
    surveys: DataFrame, assignments: DataFrame, plan: Plan = DEFAULT_PLAN
) -> DataFrame:
    """Average the ratings per period over all projects each consultant was ever assigned to, alongside the company average."""
    rated_surveys = surveys.filter(all_not_null([*PERIOD_KEYS, "satisfaction_stars"]))
    project_totals = rated_surveys.groupBy(*PERIOD_KEYS, "project_id").agg(
        *named_columns(stars="sum(satisfaction_stars)", ratings="count(*)")
    )
    project_members = (
        assignments.filter("consultant_id IS NOT NULL")
        .select("project_id", "consultant_id")
        .distinct()
    )
    consultant_totals = (
        lookup_join(project_members, project_totals, ["project_id"], "inner")
        .groupBy(*PERIOD_KEYS, "consultant_id")
        .agg(
            *named_columns(
                stars="sum(stars)",
                rating_count="sum(ratings)",
                project_count="count(*)",
            )
        )
    )
    company_averages = company_satisfaction(rated_surveys, plan).selectExpr(
        *PERIOD_KEYS, "avg_stars AS company_avg_stars"
    )
    return lookup_join(consultant_totals, company_averages, PERIOD_KEYS).selectExpr(
        *PERIOD_KEYS,
        "consultant_id",
        "rating_count",
        "project_count",
        f"{safe_divide('stars', 'rating_count')} AS avg_stars",
        "company_avg_stars",
        f"{meets_satisfaction_target(plan, 'stars', 'rating_count')} AS own_score_qualifies",
    )


def _find_question_id(label: str) -> Sql:
    matches_label = f"{forms.question_id('item')} IS NOT NULL AND contains(lower(item.title), lower({literal(label)}))"
    return forms.question_id(f"get(filter(form.items, item -> {matches_label}), 0)")


def _extract_field(field: str) -> Sql:
    def build_answer_struct(kind: str, value: Sql) -> Sql:
        return f"struct({field}_question AS question_id, {literal(kind)} AS answer_kind, {value} AS answer_value)"

    branches = [
        (
            f"{field}_answer.{struct_field} IS NOT NULL",
            build_answer_struct(kind, path.format(f"{field}_answer.{struct_field}")),
        )
        for kind, (struct_field, path) in _ANSWER_KINDS.items()
    ]
    return case_when(
        branches, build_answer_struct("default", literal(_DEFAULT_ANSWERS[field]))
    )

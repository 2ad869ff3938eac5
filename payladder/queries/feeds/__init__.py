"""Queries that read, parse and validate the feeds in the landing zone.

Readers write rejected records to the quarantine of the warehouse at ``quarantine``, or to
scratch space if no location is given.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from payladder.operators import deals, matching, surveys, time_entries
from payladder.queries.defaults import CLOSE_TIME
from payladder.sources import Landing, Warehouse, crm, forms, time_tracker
from payladder.sources.documents import (
    get_latest_records,
    nullify_raw_unless_rejected,
    filter_parsed_records,
)
from payladder.sources.schemas import (
    DEAL_DETAILS,
    DEAL_PAGES,
    IDENTITIES,
    PROJECT_RULES,
    SURVEY_PULLS,
    SURVEYS,
    TIME_PAGES,
    FeedSpec,
)
from payladder.sources.scratch import materialize, create_scratch_dir

_BACKFILL_START = datetime(2024, 10, 1, tzinfo=UTC)
_QUARTER_START = datetime(2025, 4, 1, tzinfo=UTC)


def read_deal_pages(
    spark: SparkSession, location: str, quarantine: str | None = None
) -> DataFrame:
    """Return one raw row per deal record in the CRM pages, regardless of stage."""
    records = _materialize_and_quarantine(
        DEAL_PAGES, _read_deal_records(spark, location), quarantine
    )
    return filter_parsed_records(records).drop("fetched_at", "reason", "raw")


def read_deal_collaborators(
    spark: SparkSession, location: str, quarantine: str | None = None
) -> DataFrame:
    """Return one row per deal and current collaborator, resolved to a consultant."""
    landing = Landing(spark, location)
    details_df = _materialize_and_quarantine(
        DEAL_DETAILS, crm.deal_details(landing.read(DEAL_DETAILS)), quarantine
    )
    collaborators_df = deals.get_latest_collaborators(details_df).selectExpr(
        "deal_id", "explode(collaborators) AS owner_id"
    )
    return matching.resolve_consultant(
        collaborators_df, "owner_id", landing.read(IDENTITIES)
    )


def read_time_entries(
    spark: SparkSession,
    location: str,
    start: datetime | None = _QUARTER_START,
    end: datetime | None = CLOSE_TIME,
    assignee: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Return all landed time entry records that start within the time range, optionally filtered by assignee email."""
    records = time_tracker.parse_time_entries(
        Landing(spark, location).read(TIME_PAGES), with_description=True
    )
    return time_tracker.filter_by_start_time(
        _materialize_and_quarantine(TIME_PAGES, records, quarantine),
        start,
        end,
        assignee,
    ).select(
        "page_id",
        "position",
        "entry_id",
        "started_at",
        "duration_ms",
        "email",
        "task_name",
        "description",
    )


def read_form_responses(
    spark: SparkSession, location: str, quarantine: str | None = None
) -> DataFrame:
    """Return one row per response, across all forms and pulls."""
    responses_df = forms.parse_all_responses(
        Landing(spark, location).read(SURVEY_PULLS)
    )
    intermediate_cols = ("form_body", "responses_body", "body", "replies", "record")
    return filter_parsed_records(
        _materialize_and_quarantine(
            SURVEY_PULLS, responses_df.drop(*intermediate_cols), quarantine
        )
    ).select(
        "pull_id", "position", "form_id", "response_id", "submitted_at", "answer_count"
    )


def form_questions(spark: SparkSession, location: str) -> DataFrame:
    """Return the questions in each form's current definition, with their positions."""
    return forms.get_form_questions(Landing(spark, location).read(SURVEY_PULLS))


def extract_answers(spark: SparkSession, location: str) -> DataFrame:
    """Return the source question and answer type for each response's project, client and rating."""
    return surveys.extract_answers(_read_validated_responses(spark, location))


def rejected_deals(
    spark: SparkSession, location: str, quarantine: str | None = None
) -> DataFrame:
    """Return malformed CRM pages and invalid won deal records, with rejection reasons."""
    validated_df = deals.validate_deals(_read_deal_records(spark, location))
    return _quarantine_rejected(DEAL_PAGES, validated_df, quarantine).select(
        "page_id", "position", "deal_id", "reason"
    )


def rejected_time_entries(
    spark: SparkSession, location: str, quarantine: str | None = None
) -> DataFrame:
    """Return malformed time tracker pages and invalid entries, with rejection reasons."""
    validated_df = time_entries.validate_entries(_read_entry_records(spark, location))
    return _quarantine_rejected(TIME_PAGES, validated_df, quarantine).select(
        "page_id", "position", "entry_id", "reason"
    )


def rejected_surveys(
    spark: SparkSession, location: str, quarantine: str | None = None
) -> DataFrame:
    """Return the responses skipped by the monthly load, with rejection reasons."""
    rejected_df = _quarantine_rejected(
        SURVEY_PULLS, _read_validated_responses(spark, location), quarantine
    )
    return filter_parsed_records(rejected_df).select(
        "form_id", "position", "response_id", "reason"
    )


def closed_won_deals(
    spark: SparkSession,
    location: str,
    start: datetime | None = _BACKFILL_START,
    end: datetime | None = _QUARTER_START,
) -> DataFrame:
    """Return deals won between ``start`` and ``end`` as typed rows with owner, period and recurring flag."""
    won_df = deals.closed_won_deals(_read_deal_records(spark, location), start, end)
    return matching.resolve_consultant(
        won_df, "owner_id", Landing(spark, location).read(IDENTITIES)
    ).selectExpr(
        "deal_id",
        "consultant_id",
        "deal_name",
        "deal_amount",
        "deal_currency_code AS currency_code",
        "closed_at",
        "close_date",
        "year",
        "quarter",
        "is_recurring_business",
    )


def normalize_deals(spark: SparkSession, location: str) -> DataFrame:
    """Normalize all won deals to the deals table schema, one row per participant, for a full backfill."""
    landing = Landing(spark, location)
    won_df = deals.closed_won_deals(_read_deal_records(spark, location))
    participants_df = deals.expand_collaborators(
        won_df, crm.deal_details(landing.read(DEAL_DETAILS))
    )
    return deals.normalize_deals(participants_df, landing.read(IDENTITIES))


def normalize_time_entries(
    spark: SparkSession, location: str, zone: str = "UTC", quarantine: str | None = None
) -> DataFrame:
    """Normalize landed time entries to the hours table schema, deriving dates in the time zone ``zone``."""
    landing = Landing(spark, location)
    validated_df = _materialize_and_quarantine(
        TIME_PAGES,
        time_entries.validate_entries(_read_entry_records(spark, location)),
        quarantine,
    )
    return time_entries.normalize_time_entries(
        time_entries.get_latest_valid_entries(validated_df),
        landing.read(IDENTITIES),
        landing.read(PROJECT_RULES),
        zone=zone,
    )


def unmapped_identities(spark: SparkSession, location: str) -> DataFrame:
    """Return owner IDs and emails with no consultant mapping, with affected record counts and suggested matches."""
    won_df = get_latest_records(_read_deal_records(spark, location), "deal_id").filter(
        deals.IS_WON
    )
    entries_df = get_latest_records(_read_entry_records(spark, location), "entry_id")
    owners_df = won_df.selectExpr("'deals' AS feed", "owner_id AS source_key")
    emails_df = entries_df.selectExpr("'time' AS feed", "email AS source_key")
    return matching.unmapped_identities(
        owners_df.union(emails_df), Landing(spark, location).read(IDENTITIES)
    )


def match_projects(spark: SparkSession, location: str) -> DataFrame:
    """Return each distinct task name and survey project name with its matching project rules."""
    rules_df = Landing(spark, location).read(PROJECT_RULES)
    entries_df = filter_parsed_records(_read_entry_records(spark, location))
    surveys_df = Warehouse(spark, location).read(SURVEYS)
    task_matches_df = matching.summarize_project_matches(
        entries_df, "task_name", rules_df, matching.TIME_FEED
    )
    return task_matches_df.union(
        matching.summarize_project_matches(
            surveys_df, "project_name", rules_df, matching.SURVEY_FEED
        )
    )


def suggest_project_rules(
    spark: SparkSession, location: str, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match misspelled task names to projects so that their hours can count as project hours."""
    entries_df = get_latest_records(_read_entry_records(spark, location), "entry_id")
    return matching.suggest_project_rules(
        entries_df, Landing(spark, location).read(PROJECT_RULES), max_edits
    )


def approx_frequent_unmatched_tasks(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the most frequent unmatched task names, to show where a new rule would have the most impact."""
    rules_df = Landing(spark, location).read(PROJECT_RULES)
    return matching.frequent_unmatched_tasks(
        _read_entry_records(spark, location), rules_df
    )


def _read_deal_records(spark: SparkSession, location: str) -> DataFrame:
    return crm.parse_deal_records(Landing(spark, location).read(DEAL_PAGES))


def _read_entry_records(spark: SparkSession, location: str) -> DataFrame:
    return time_tracker.parse_time_entries(Landing(spark, location).read(TIME_PAGES))


def _read_validated_responses(spark: SparkSession, location: str) -> DataFrame:
    return surveys.validate_responses(Landing(spark, location).read(SURVEY_PULLS))


def _materialize_and_quarantine(
    feed: FeedSpec, records: DataFrame, quarantine: str | None
) -> DataFrame:
    """Materialize ``records`` so that the quarantine write and the result share a single scan of the feed."""
    materialized_df = materialize(nullify_raw_unless_rejected(records))
    _quarantine_rejected(feed, materialized_df, quarantine)
    return materialized_df


def _quarantine_rejected(
    feed: FeedSpec, records: DataFrame, quarantine: str | None
) -> DataFrame:
    spark = records.sparkSession
    return Warehouse(spark, quarantine or create_scratch_dir(spark)).quarantine(
        feed, records
    )

"""Incrementally merge new records, and records affected by lookup changes, into the warehouse tables.

Each merge runs inside a warehouse transaction, expects the feeds to be ingested and the lookup changes to be tracked
already, and returns the number of rows written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from payladder.jobs.intake import PendingBatches, FeedIngestion, absorbing
from payladder.jobs.lookups import Lookups
from payladder.operators import deals, surveys
from payladder.operators.matching import SURVEY_FEED, TIME_FEED, filter_by_keywords
from payladder.relational.grouping import union_by_name
from payladder.relational.joins import lookup_join
from payladder.sources import Table
from payladder.sources.documents import nullify_raw_unless_rejected
from payladder.sources.schemas import (
    DEAL_CLIENTS,
    DEAL_DETAILS,
    DEAL_PAGES,
    DEALS,
    HOURS,
    IDENTITIES,
    PROJECT_RULES,
    SURVEY_PULLS,
    SURVEYS,
    TIME_PAGES,
)
from payladder.sources.scratch import cached, counted

# Job names, used as checkpoint keys in table metadata.
REFRESH, UPSERT = "refresh", "upsert"


def merge_hours(table: Table, batch: DataFrame) -> int:
    """Upsert rows by ``report_id`` and return the row count of the batch."""
    with counted(batch) as (rows, row_count):
        table.merge(rows, ["report_id"])
    return row_count


def get_effective_entries(job: str, ingestion: FeedIngestion) -> DataFrame:
    """Return the effective record for each time entry.

    If the latest record was rejected, a refresh falls back to the last valid one, while an upsert skips the entry.
    """
    return ingestion.standing() if job == REFRESH else ingestion.current()


def merge_time_entries(lookups: Lookups, job: str) -> int:
    """Merge the time entries that are new or edited, or whose email or task name is affected by a lookup change."""
    table = lookups.warehouse.table(HOURS)
    ingestion = FeedIngestion(lookups.warehouse, TIME_PAGES)
    identity_log = lookups.log(IDENTITIES)
    rule_log = lookups.log(PROJECT_RULES)
    with absorbing(table, job, [ingestion.table, identity_log, rule_log]) as pending:
        if not pending:
            return 0
        entries = get_effective_entries(job, ingestion)
        affected_dfs, processed_entries = [
            entries.filter(pending.due(ingestion.table))
        ], entries.filter(f"NOT {pending.due(ingestion.table)}")
        if (changes := _get_lookup_changes(pending, identity_log)) is not None:
            emails = changes.selectExpr("source_key AS email")
            affected_dfs.append(
                lookup_join(processed_entries, emails, ["email"], "semi")
            )
            processed_entries = lookup_join(
                processed_entries, emails, ["email"], "anti"
            )
        if (changes := _get_lookup_changes(pending, rule_log)) is not None:
            affected_dfs.append(
                filter_by_keywords(processed_entries, "task_name", changes, TIME_FEED)
            )
        return merge_hours(table, lookups.hours_rows(union_by_name(affected_dfs)))


def merge_deals(lookups: Lookups, channels: Mapping[str, str] | None) -> int:
    """Replace the rows of the deals that have a new record, new collaborators, or a changed participant or client."""
    warehouse = lookups.warehouse
    table = warehouse.table(DEALS)
    page_ingestion = FeedIngestion(warehouse, DEAL_PAGES)
    detail_ingestion = FeedIngestion(warehouse, DEAL_DETAILS)
    identity_log = lookups.log(IDENTITIES)
    client_log = lookups.log(DEAL_CLIENTS)
    with absorbing(
        table,
        REFRESH,
        [page_ingestion.table, detail_ingestion.table, identity_log, client_log],
        dict(channels or {}),
    ) as pending:
        if not pending:
            return 0
        affected_dfs = [
            ingestion.standing().filter(pending.due(ingestion.table))
            for ingestion in (page_ingestion, detail_ingestion)
        ]
        if (changes := _get_lookup_changes(pending, identity_log)) is not None:
            participant_dfs = [
                page_ingestion.standing(),
                detail_ingestion.standing().selectExpr(
                    "deal_id", "explode(collaborators) AS owner_id"
                ),
            ]
            affected_dfs += [
                lookup_join(
                    df,
                    changes.selectExpr("source_key AS owner_id"),
                    ["owner_id"],
                    "semi",
                )
                for df in participant_dfs
            ]
        if (changes := _get_lookup_changes(pending, client_log)) is not None:
            affected_dfs.append(changes)

        with cached(
            union_by_name(df.select("deal_id") for df in affected_dfs).distinct()
        ) as affected_ids:
            records, details = (
                (
                    ingestion.standing()
                    if pending.is_everything
                    else ingestion.standing_for(affected_ids)
                )
                for ingestion in (page_ingestion, detail_ingestion)
            )
            won_deals = deals.parse_deals(records).filter("booked")
            with counted(lookups.deal_rows(won_deals, details, channels)) as (
                batch,
                row_count,
            ):
                # Rejected records are ignored, so they never cause a stored deal to be deleted.
                table.merge(batch, ["deal_id"], outdated=records)
        return row_count


def merge_surveys(lookups: Lookups) -> int:
    """Replace the ratings of the forms that have a new pull, or a project name affected by a rule change."""
    warehouse = lookups.warehouse
    table = warehouse.table(SURVEYS)
    pull_ingestion = FeedIngestion(warehouse, SURVEY_PULLS)
    rule_log = lookups.log(PROJECT_RULES)
    with absorbing(table, REFRESH, [pull_ingestion.table, rule_log]) as pending:
        if not pending:
            return 0
        affected_pulls = pull_ingestion.standing().filter(
            pending.due(pull_ingestion.table)
        )
        if (changes := _get_lookup_changes(pending, rule_log)) is not None:
            affected_ids = filter_by_keywords(
                table.read_widened(), "project_name", changes, SURVEY_FEED
            ).select("form_id")
            processed_pulls = pull_ingestion.standing().filter(
                f"NOT {pending.due(pull_ingestion.table)}"
            )
            affected_pulls = affected_pulls.unionByName(
                lookup_join(
                    processed_pulls, affected_ids.distinct(), ["form_id"], "semi"
                )
            )

        with cached(validate_responses(affected_pulls)) as responses, counted(
            lookups.survey_rows(responses)
        ) as (batch, row_count):
            warehouse.quarantine(SURVEY_PULLS, responses, keep_earlier=True)
            table.merge(batch, ["form_id"], outdated=affected_pulls)
        return row_count


def validate_responses(
    pulls: DataFrame, labels: surveys.QuestionLabels = surveys.DEFAULT_LABELS
) -> DataFrame:
    """Return the responses in the ingested ``pulls``, with a rejection ``reason`` on each invalid one."""
    return nullify_raw_unless_rejected(
        surveys.validate_parsed_pulls(pulls.drop("position", "reason"), labels)
    )


def _get_lookup_changes(pending: PendingBatches, change_log: Table) -> DataFrame | None:
    """Return the lookup entries inserted or deleted since the last merge, or None if unchanged or on a full load."""
    return (
        change_log.read().filter(pending.due(change_log))
        if pending.has(change_log) and not pending.is_everything
        else None
    )

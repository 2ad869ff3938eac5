"""Data quality checks for issues that would cause incorrect payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payladder.operators import audits, deals, time_entries
from payladder.sources import Landing, Warehouse, crm, time_tracker
from payladder.sources.schemas import (
    DEAL_PAGES,
    DEALS,
    HOURS,
    IDENTITIES,
    SURVEYS,
    TIME_PAGES,
)


def key_integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find null, duplicate and orphaned keys in the six input tables."""
    return audits.key_integrity_audit(Warehouse(spark, location).inputs())


def period_mismatch_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find deals, hours and ratings whose stored period does not match their date."""
    return audits.period_mismatch_audit(
        *map(Warehouse(spark, location).read, (DEALS, HOURS, SURVEYS))
    )


def deal_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find deals that are double-counted in company bookings or do not have exactly one owner row."""
    return audits.deal_conflicts(Warehouse(spark, location).read(DEALS))


def collaboration_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group consultants connected by shared deals and report each group's credit in excess of its bookings."""
    return audits.collaboration_groups(Warehouse(spark, location).read(DEALS))


def reconcile_deal_feed(spark: SparkSession, location: str) -> DataFrame:
    """Find won deals that were never loaded, stored deals that are no longer won, and amount mismatches."""
    records_df = crm.parse_deal_records(Landing(spark, location).read(DEAL_PAGES))
    return deals.reconcile_deal_feed(records_df, Warehouse(spark, location).read(DEALS))


def deal_pull_completeness(spark: SparkSession, location: str) -> DataFrame:
    """Check that each CRM pull is complete by following its pagination cursors."""
    return deals.deal_pull_completeness(
        crm.parse_deal_pages(Landing(spark, location).read(DEAL_PAGES))
    )


def overlapping_time_entries(spark: SparkSession, location: str) -> DataFrame:
    """Find pairs of overlapping time entries for the same consultant, which cause time to be paid twice."""
    landing = Landing(spark, location)
    records_df = time_tracker.parse_time_entries(landing.read(TIME_PAGES))
    return time_entries.overlapping_time_entries(records_df, landing.read(IDENTITIES))

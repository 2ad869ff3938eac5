"""Dry runs of the batch jobs. Each query runs the real job in a sandbox and returns its output table.

To persist changes to a warehouse, call ``payladder.jobs`` or use the CLI.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from payladder.jobs import (
    calculation,
    loads,
    mapping_fixes,
    payroll,
    profiles,
    publishing,
    recovery,
    repeats,
    tables,
    upkeep,
)
from payladder.jobs.intake import FeedIngestion
from payladder.jobs.lookups import Lookups
from payladder.operators.sales import DEFAULT_CHANNELS
from payladder.periods import Period
from payladder.plans import DEFAULT_PLAN, Plan
from payladder.queries.defaults import CLOSE_DATE, CLOSE_PERIOD, CLOSE_TIME, MONTH_ENDS
from payladder.queries.results import Results
from payladder.sources import Landing, Warehouse
from payladder.sources.schemas import (
    ASSIGNMENTS,
    CALENDAR,
    DEAL_CLIENTS,
    DEAL_HISTORY,
    DEALS,
    HOURS,
    INPUT_TABLES,
    RESULTS,
    ROSTER,
    SURVEYS,
    TIME_PAGES,
)


def create_warehouse_tables(spark: SparkSession, location: str) -> DataFrame:
    """Create the seven tables, load the six input tables, and describe every stored column."""
    sandbox = Warehouse(spark, location).sandbox()
    tables.create_tables(sandbox, exports=location)
    return tables.describe_tables(sandbox)


def sync_deals(
    spark: SparkSession, location: str, run_date: date = CLOSE_DATE
) -> DataFrame:
    """Return the deals table after the quarterly load, which overwrites it with only this quarter's won deals."""
    sandbox = Warehouse(spark, location).sandbox()
    loads.sync_deals(Landing(spark, location), sandbox, run_date)
    return sandbox.read(DEALS)


def replace_deal_periods(
    spark: SparkSession, location: str, period: Period = CLOSE_PERIOD
) -> DataFrame:
    """Return the deals table after loading the current won deals, overwriting only the periods they belong to."""
    sandbox = Warehouse(spark, location).sandbox(copy=[DEALS])
    loads.replace_deal_periods(Landing(spark, location), sandbox, period)
    return sandbox.read(DEALS).drop("client_name", "channel")


def resolve_clients_and_channels(
    spark: SparkSession, location: str, channels: Mapping[str, str] = DEFAULT_CHANNELS
) -> DataFrame:
    """Build the client and channel lookup table for won deals from stored deals and a source-to-channel mapping."""
    sandbox = Warehouse(spark, location).sandbox(borrow=[DEALS])
    loads.resolve_clients_and_channels(Landing(spark, location), sandbox, channels)
    return sandbox.read(DEAL_CLIENTS)


def deal_stage_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the change history of each deal's stage, amount and owner, for resolving commission disputes."""
    sandbox = Warehouse(spark, location).sandbox()
    loads.record_deal_history(Landing(spark, location), sandbox)
    return sandbox.read(DEAL_HISTORY)


def sync_time_entries(
    spark: SparkSession, location: str, run_time: datetime = CLOSE_TIME
) -> DataFrame:
    """Return the hours table after the weekly load appends the last seven days."""
    sandbox = Warehouse(spark, location).sandbox(copy=[HOURS])
    loads.sync_time_entries(Landing(spark, location), sandbox, run_time)
    return sandbox.read(HOURS)


def append_with_new_column(spark: SparkSession, location: str) -> DataFrame:
    """Return the hours table after a backfill adds ``description`` to its schema. The column is null in older rows."""
    sandbox = Warehouse(spark, location).sandbox(copy=[HOURS])
    loads.backfill_time_entries(Landing(spark, location), sandbox)
    return sandbox.table(HOURS).read_widened()


def upsert_time_entries(spark: SparkSession, location: str) -> DataFrame:
    """Return the hours table after upserting edited and late-arriving entries."""
    sandbox = Warehouse(spark, location).sandbox(copy=[HOURS])
    loads.upsert_time_entries(Landing(spark, location), sandbox)
    return sandbox.read(HOURS)


def sync_surveys(spark: SparkSession, location: str) -> DataFrame:
    """Return the satisfaction table after the monthly load of all form responses."""
    sandbox = Warehouse(spark, location).sandbox()
    loads.sync_surveys(Landing(spark, location), sandbox)
    return sandbox.table(SURVEYS).read_or_empty()


def quarterly_bonuses(
    spark: SparkSession,
    location: str,
    period: Period | None = None,
    run_time: datetime | None = None,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Return the results table: seven metrics, eight payouts and their total per eligible consultant and period."""
    sandbox = Warehouse(spark, location).sandbox(borrow=INPUT_TABLES)
    calculation.calculate_bonuses(sandbox, period, run_time, plan)
    return sandbox.read(RESULTS)


def quarter_close(
    spark: SparkSession,
    location: str,
    period: Period = CLOSE_PERIOD,
    run_time: datetime = CLOSE_TIME,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Close one period from the raw feeds (three loads, then the bonus calculation) and return its results."""
    sandbox = Warehouse(spark, location).sandbox(
        borrow=[ROSTER, ASSIGNMENTS], copy=[HOURS]
    )
    upkeep.close_quarter(Landing(spark, location), sandbox, period, run_time, plan)
    return sandbox.read(RESULTS)


def refresh_warehouse(
    spark: SparkSession,
    location: str,
    run_times: Sequence[datetime] = MONTH_ENDS,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Refresh a copy of the warehouse at each run time and return the main metrics for all results."""
    sandbox = Warehouse(spark, location).sandbox()
    tables.create_tables(sandbox, exports=location)
    for run_time in run_times:
        upkeep.refresh_warehouse(Landing(spark, location), sandbox, run_time, plan)
    company_cols = ("company_booking_total", "recurring_business_pct")
    consultant_cols = (
        "individual_tcv",
        "project_hours",
        "total_quarter_hours",
        "customer_satisfaction_score",
        "total_bonus",
    )
    return sandbox.read(RESULTS).select(
        "consultant_id", "plan_type", "year", "quarter", *company_cols, *consultant_cols
    )


def payroll_ledger(
    spark: SparkSession,
    location: str,
    run_times: Sequence[datetime] = MONTH_ENDS,
    consultant_id: str | None = None,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Return the payroll ledger: the initial amounts due, plus the back pay and clawbacks posted by each refresh."""
    sandbox = _create_fact_sandbox(spark, location)
    for run_time in (None, *run_times):
        payroll.run_payroll(Landing(spark, location), sandbox, run_time, plan)
    return payroll.read_postings(sandbox, consultant_id)


def explain_restatement(
    spark: SparkSession,
    location: str,
    run_time: datetime = CLOSE_TIME,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Return the old and new value of each pay component changed by ingesting the feeds, per consultant and period."""
    sandbox = _create_fact_sandbox(spark, location)
    calculation.calculate_bonuses(sandbox, None, run_time, plan)
    baseline_version = sandbox.version
    upkeep.refresh_warehouse(Landing(spark, location), sandbox, run_time)
    return payroll.explain_restatement(sandbox, since_version=baseline_version)


def rollback_load(
    spark: SparkSession, location: str, run_date: date = CLOSE_DATE
) -> DataFrame:
    """Simulate rolling back a load that overwrote historical deals, and return control totals for every version.

    Hours and surveys loaded before the rollback are preserved. Another load, which would have duplicated every
    time entry, writes its rows but is never committed.
    """
    landing = Landing(spark, location)
    sandbox = _create_fact_sandbox(spark, location)
    loads.sync_deals(landing, sandbox, run_date)
    loads.upsert_time_entries(landing, sandbox)
    with sandbox.trial() as trial:
        trial.table(HOURS).append(
            Lookups(landing, trial).hours_rows(
                FeedIngestion(trial, TIME_PAGES).current()
            )
        )
    loads.sync_surveys(landing, sandbox)
    recovery.restore_table(sandbox, DEALS, version=0)
    return recovery.compute_control_totals(sandbox)


def hours_load_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return the rows deleted from and inserted into the hours table by upserting all entries, as an audit trail."""
    sandbox = Warehouse(spark, location).sandbox(copy=[HOURS])
    loads.upsert_time_entries(Landing(spark, location), sandbox)
    return recovery.diff_table_versions(sandbox, HOURS, since=0)


def drop_repeated_assignments(
    spark: SparkSession,
    location: str,
    run_time: datetime = CLOSE_TIME,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Deduplicate assignments and return each pay component that changes as a result."""
    sandbox = Warehouse(spark, location).sandbox(
        borrow=set(INPUT_TABLES) - {ASSIGNMENTS}, copy=[ASSIGNMENTS]
    )
    calculation.calculate_bonuses(sandbox, None, run_time, plan)
    baseline_version = sandbox.version
    repeats.deduplicate_tables(sandbox, [ASSIGNMENTS], run_time)
    return payroll.explain_restatement(sandbox, since_version=baseline_version)


def apply_mapping_fixes(
    spark: SparkSession,
    location: str,
    run_time: datetime = CLOSE_TIME,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Apply all suggested mappings and return the unmapped hours they resolve, with each bonus before and after."""
    landing = Landing(spark, location)
    sandbox = Warehouse(spark, location).sandbox(
        borrow=set(INPUT_TABLES) - {HOURS}, copy=[HOURS]
    )
    loads.upsert_time_entries(landing, sandbox)
    calculation.calculate_bonuses(sandbox, None, run_time, plan)
    return mapping_fixes.apply_mapping_fixes(
        sandbox, mapping_fixes.suggest_mapping_fixes(landing, sandbox), run_time
    )


def publish_validation_reports(
    spark: SparkSession,
    location: str,
    period: Period = CLOSE_PERIOD,
    plan: Plan = DEFAULT_PLAN,
) -> DataFrame:
    """Publish the fourteen validation reports for a period and return their row counts."""
    sandbox = Warehouse(spark, location).sandbox(borrow=INPUT_TABLES)
    return publishing.publish_validation_reports(
        sandbox, period, f"{sandbox.location}/reports", plan=plan
    )


def export_advisor_profiles(
    spark: SparkSession, location: str, plan: Plan = DEFAULT_PLAN
) -> DataFrame:
    """Export one JSON document per consultant, then read the documents back and summarize each one."""
    sandbox = Warehouse(spark, location).sandbox()
    sandbox.table(RESULTS).replace(Results(spark, location, plan).recent())
    profiles.export_advisor_profiles(sandbox, sandbox.location, plan)
    return profiles.summarize_profiles(
        profiles.read_advisor_profiles(spark, sandbox.location)
    )


def _create_fact_sandbox(spark: SparkSession, location: str) -> Warehouse:
    return Warehouse(spark, location).sandbox(
        borrow=[ROSTER, ASSIGNMENTS, CALENDAR], copy=[DEALS, HOURS, SURVEYS]
    )

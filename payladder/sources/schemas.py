"""Names and schemas of the warehouse tables and landing zone feeds.

Tables have no keys or constraints: every column is nullable, and rows and IDs may be duplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
FLAG = BooleanType()
DATE = DateType()
INSTANT = TimestampType()


def columns(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """The definition of a stored table. If ``by_period`` is set, the table is partitioned by year and quarter.

    ``sorted_by`` is the sort column used for point lookups, and ``indexed_by`` is the ID column used to match incoming
    batches to existing rows. An ``append_only`` table rejects any change that would remove a row.
    """

    name: str
    schema: StructType
    by_period: bool = False
    sorted_by: str | None = None
    indexed_by: str | None = None
    append_only: bool = False


@dataclass(frozen=True)
class FeedSpec:
    """The definition of a landed feed with one ``schema`` row per request. ``locator`` columns identify a rejected record."""

    name: str
    schema: StructType
    locator: StructType

    @property
    def quarantine(self) -> TableSpec:
        rejection_fields = columns(reason=TEXT, fetched_at=INSTANT, raw=TEXT)
        return TableSpec(
            f"quarantine/{self.name}", StructType([*self.locator, *rejection_fields])
        )


ROSTER = TableSpec(
    "consultant_master",
    columns(
        consultant_id=TEXT,
        consultant_name=TEXT,
        plan_type=TEXT,
        eligible_for_comp=FLAG,
        active=FLAG,
    ),
)

DEALS = TableSpec(
    "deals_report",
    columns(
        deal_id=TEXT,
        consultant_id=TEXT,
        quarter=INTEGER,
        year=INTEGER,
        deal_name=TEXT,
        deal_amount=NUMBER,
        close_date=DATE,
        participation_type=TEXT,
        is_recurring_business=FLAG,
        client_name=TEXT,
        channel=TEXT,
        deal_type=TEXT,
    ),
    by_period=True,
    indexed_by="deal_id",
)

ASSIGNMENTS = TableSpec(
    "consultant_projects_master",
    columns(
        project_id=TEXT,
        consultant_id=TEXT,
        project_name=TEXT,
        client_name=TEXT,
        assigned_sow_hours=NUMBER,
        planned_start_date=DATE,
        planned_end_date=DATE,
        actual_start_date=DATE,
        actual_end_date=DATE,
        project_status=TEXT,
        deal_id=TEXT,
        quarter=INTEGER,
        year=INTEGER,
    ),
    by_period=True,
)

HOURS = TableSpec(
    "consultant_report",
    columns(
        report_id=TEXT,
        consultant_id=TEXT,
        project_id=TEXT,
        week_start_date=DATE,
        week_end_date=DATE,
        logged_hours=NUMBER,
        quarter=INTEGER,
        year=INTEGER,
        week_number=INTEGER,
    ),
    by_period=True,
    indexed_by="report_id",
)

CALENDAR = TableSpec(
    "time_master",
    columns(
        time_id=TEXT,
        quarter=INTEGER,
        year=INTEGER,
        start_quarter_date=DATE,
        end_quarter_date=DATE,
        company_booking_target=NUMBER,
        recurring_target_pct=NUMBER,
        active=FLAG,
    ),
)

SURVEYS = TableSpec(
    "customer_satisfaction",
    columns(
        satisfaction_id=TEXT,
        project_id=TEXT,
        client_name=TEXT,
        project_name=TEXT,
        satisfaction_stars=INTEGER,
        survey_date=DATE,
        quarter=INTEGER,
        year=INTEGER,
    ),
    by_period=True,
)

RESULTS = TableSpec(
    "quarterly_bonus_results",
    columns(
        consultant_id=TEXT,
        consultant_name=TEXT,
        plan_type=TEXT,
        quarter=INTEGER,
        year=INTEGER,
        company_booking_total=NUMBER,
        company_target_achievement_pct=NUMBER,
        company_booking_bonus=NUMBER,
        recurring_business_pct=NUMBER,
        recurring_business_bonus=NUMBER,
        individual_tcv=NUMBER,
        individual_commission=NUMBER,
        project_hours=NUMBER,
        total_quarter_hours=NUMBER,
        project_hours_percentage=NUMBER,
        utilization_bonus=NUMBER,
        efficiency_bonus=NUMBER,
        timeline_adherence_percentage=NUMBER,
        timeline_bonus=NUMBER,
        customer_satisfaction_score=NUMBER,
        customer_satisfaction_bonus=NUMBER,
        mbo_completed=FLAG,
        mbo_bonus=NUMBER,
        total_bonus=NUMBER,
        calculation_date=INSTANT,
    ),
    by_period=True,
    sorted_by="consultant_id",
)

INPUT_TABLES = (ROSTER, DEALS, ASSIGNMENTS, HOURS, CALENDAR, SURVEYS)

PAYROLL_LEDGER = TableSpec(
    "payroll_ledger",
    columns(
        run_number=INTEGER,
        consultant_id=TEXT,
        year=INTEGER,
        quarter=INTEGER,
        due_amount=NUMBER,
        posted_amount=NUMBER,
        balance=NUMBER,
    ),
    by_period=True,
    sorted_by="consultant_id",
    append_only=True,
)

PAYROLL_BALANCES = TableSpec(
    "payroll_balances",
    columns(consultant_id=TEXT, balance=NUMBER),
    sorted_by="consultant_id",
)

DEAL_HISTORY = TableSpec(
    "deal_stage_history",
    columns(
        deal_id=TEXT,
        version=INTEGER,
        dealstage=TEXT,
        amount=TEXT,
        owner_id=TEXT,
        valid_from=INSTANT,
        valid_to=INSTANT,
    ),
)

DEAL_CLIENTS = TableSpec(
    "deal_clients",
    columns(
        deal_id=TEXT,
        client_name=TEXT,
        matched_by=TEXT,
        candidate_count=INTEGER,
        channel=TEXT,
    ),
)

IDENTITIES = TableSpec("identity_map", columns(source_key=TEXT, consultant_id=TEXT))

PROJECT_RULES = TableSpec(
    "project_rules", columns(priority=INTEGER, feed=TEXT, keyword=TEXT, project_id=TEXT)
)

# Accepted mappings that fill gaps in the two lookup tables, stored in the warehouse. task_name is the full name, lowercased.
ACCEPTED_IDENTITIES = TableSpec("accepted_identities", IDENTITIES.schema)

ACCEPTED_TASKS = TableSpec("accepted_tasks", columns(task_name=TEXT, project_id=TEXT))

DEAL_PAGES = FeedSpec(
    "deal_pages",
    columns(
        page_id=INTEGER,
        pull_id=INTEGER,
        after_cursor=TEXT,
        fetched_at=INSTANT,
        body=TEXT,
    ),
    locator=columns(page_id=INTEGER, position=INTEGER, deal_id=TEXT),
)

DEAL_DETAILS = FeedSpec(
    "deal_details",
    columns(request_id=INTEGER, fetched_at=INSTANT, body=TEXT),
    locator=columns(request_id=INTEGER),
)

TIME_PAGES = FeedSpec(
    "time_entry_pages",
    columns(page_id=INTEGER, fetched_at=INSTANT, body=TEXT),
    locator=columns(page_id=INTEGER, position=INTEGER, entry_id=TEXT),
)

SURVEY_PULLS = FeedSpec(
    "survey_pulls",
    columns(
        pull_id=INTEGER,
        form_id=TEXT,
        fetched_at=INSTANT,
        form_body=TEXT,
        responses_body=TEXT,
    ),
    locator=columns(pull_id=INTEGER, form_id=TEXT, position=INTEGER, response_id=TEXT),
)

FEEDS = (DEAL_PAGES, DEAL_DETAILS, TIME_PAGES, SURVEY_PULLS)

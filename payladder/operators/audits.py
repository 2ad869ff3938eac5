"""Data quality audits for rows that drop or duplicate pay. Tables have no constraints, and pay uses them as is."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from payladder.functions.exact import to_dollars
from payladder.functions.expressions import (
    Sql,
    all_not_null,
    literal,
    named_columns,
    with_columns,
)
from payladder.operators.matching import UNKNOWN_CONSULTANT
from payladder.operators.measures import AMOUNT_CENTS, ASSIGNMENT_KEYS
from payladder.periods import PERIOD_KEYS
from payladder.relational.components import connected_components
from payladder.relational.grouping import (
    union_by_name,
    sum_by_key,
    sum_by_high_cardinality_key,
)
from payladder.relational.joins import lookup_join
from payladder.sources.schemas import (
    ASSIGNMENTS,
    CALENDAR,
    DEALS,
    HOURS,
    ROSTER,
    SURVEYS,
)
from payladder.sources.scratch import materialize

# The expected (unenforced) primary key of each table.
PRIMARY_KEYS = {
    ROSTER.name: ("consultant_id",),
    DEALS.name: ("deal_id", "consultant_id"),
    ASSIGNMENTS.name: ASSIGNMENT_KEYS,
    HOURS.name: ("report_id",),
    CALENDAR.name: PERIOD_KEYS,
    SURVEYS.name: ("satisfaction_id",),
}


class _ForeignKey(NamedTuple):
    """A foreign key from ``tables`` to the parent table ``master``. Nulls are allowed unless ``required``."""

    check: str
    columns: tuple[str, ...]
    master: str
    tables: tuple[str, ...]
    required: bool = False


_FOREIGN_KEYS = (
    _ForeignKey(
        "unknown_consultant",
        ("consultant_id",),
        ROSTER.name,
        (DEALS.name, ASSIGNMENTS.name, HOURS.name),
    ),
    _ForeignKey(
        "unknown_project", ("project_id",), ASSIGNMENTS.name, (HOURS.name, SURVEYS.name)
    ),
    _ForeignKey("unknown_deal", ("deal_id",), DEALS.name, (ASSIGNMENTS.name,)),
    _ForeignKey(
        "unknown_period",
        PERIOD_KEYS,
        CALENDAR.name,
        (DEALS.name, ASSIGNMENTS.name, HOURS.name, SURVEYS.name),
        True,
    ),
)


def key_integrity_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table with a null primary key, a duplicate primary key or an orphaned foreign key.

    Checks on the same columns share one aggregation that counts rows per key in every table involved.
    This avoids joins, and hot keys are partially aggregated before the shuffle. Keys that no other table
    references are nearly unique, so their aggregation uses more tasks as the table grows.
    """
    column_sets = dict.fromkeys(
        [*PRIMARY_KEYS.values(), *(fk.columns for fk in _FOREIGN_KEYS)]
    )
    return union_by_name(
        _run_key_checks(key_columns, tables) for key_columns in column_sets
    )


def _run_key_checks(
    key_columns: tuple[str, ...], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run all checks on ``key_columns``, using one row count column per table (null where the key is absent)."""
    key_not_null = f"({all_not_null(key_columns)})"
    failure_exprs: dict[tuple[str, str], Sql] = {}
    table_names = [
        name for name, primary_key in PRIMARY_KEYS.items() if primary_key == key_columns
    ]
    for name in table_names:
        failure_exprs[name, "null_key"] = f"IF({key_not_null}, 0, {name})"
        failure_exprs[name, "repeated_key"] = f"IF({key_not_null}, {name} - 1, 0)"
    for fk in (fk for fk in _FOREIGN_KEYS if fk.columns == key_columns):
        table_names += [fk.master, *fk.tables]
        is_orphan = f"IF({key_not_null}, {fk.master} IS NULL, {literal(fk.required)})"
        failure_exprs.update(
            {(name, fk.check): f"IF({is_orphan}, {name}, 0)" for name in fk.tables}
        )

    key_dfs = [
        tables[name].selectExpr(*key_columns, f"1 AS {name}")
        for name in dict.fromkeys(table_names)
    ]
    key_counts = (
        sum_by_high_cardinality_key(key_columns, *key_dfs)
        if len(key_dfs) == 1
        else sum_by_key(key_columns, *key_dfs)
    )
    check_structs = ", ".join(f"""struct(
            {literal(name)} AS table_name, {literal(check)} AS check_name,
            coalesce(sum({name}), 0) AS total_rows, coalesce(sum({failed_rows}), 0) AS failed_rows
        )""" for (name, check), failed_rows in failure_exprs.items())
    return key_counts.selectExpr(f"inline(array({check_structs}))")


def period_mismatch_audit(
    deals: DataFrame, timesheets: DataFrame, surveys: DataFrame
) -> DataFrame:
    """Find rows stored, and so paid, in a period that does not match their date. A week may match on either end."""

    def find_mismatches(
        df: DataFrame,
        table_name: str,
        id_column: str,
        date_column: str,
        *alternate_dates: Sql,
    ) -> DataFrame:
        matches_period = " OR ".join(
            f"(year <=> year({date}) AND quarter <=> quarter({date}))"
            for date in (date_column, *alternate_dates)
        )
        record_columns = named_columns(
            table_name=literal(table_name), record_id=id_column, record_date=date_column
        )
        return df.filter(
            f"{date_column} IS NOT NULL AND NOT ({matches_period})"
        ).select(*record_columns, *PERIOD_KEYS)

    mismatches = union_by_name(
        [
            find_mismatches(deals, DEALS.name, "deal_id", "close_date"),
            find_mismatches(
                timesheets,
                HOURS.name,
                "report_id",
                "week_start_date",
                "date_add(week_start_date, 6)",
            ),
            find_mismatches(surveys, SURVEYS.name, "satisfaction_id", "survey_date"),
        ]
    )
    return mismatches.groupBy(*mismatches.columns).agg(
        *named_columns(row_count="count(*)")
    )


def deal_conflicts(deals: DataFrame) -> DataFrame:
    """Find deals that are counted more than once in company bookings or do not have exactly one owner row."""
    booked_versions = (
        deals.filter("deal_id IS NOT NULL")
        .groupBy(
            "deal_id",
            *PERIOD_KEYS,
            *named_columns(amount_cents=AMOUNT_CENTS),
            "is_recurring_business",
        )
        .agg(
            *named_columns(
                row_count="count(*)",
                owner_rows="count_if(participation_type = 'Owner')",
            )
        )
    )
    totals = booked_versions.groupBy("deal_id").agg(
        *named_columns(
            row_count="sum(row_count)",
            booked_versions="count(*)",
            owner_rows="sum(owner_rows)",
            booked_amount=to_dollars("sum(amount_cents)"),
            excess_amount=to_dollars("sum(amount_cents) - max(amount_cents)"),
        )
    )
    return totals.filter("booked_versions > 1 OR owner_rows <> 1")


def collaboration_groups(deals: DataFrame) -> DataFrame:
    """Group consultants into connected components by shared deals, with each group's total credit and bookings.

    Each deal links its participants to a single anchor participant. This yields the same components as
    linking every pair, with only one edge per row.
    """
    participants = deals.filter(
        f"deal_id IS NOT NULL AND consultant_id <> {literal(UNKNOWN_CONSULTANT)}"
    )
    bookings = participants.groupBy("deal_id").agg(
        *named_columns(
            anchor="min(consultant_id)", booking_cents=f"max({AMOUNT_CENTS})"
        )
    )
    edges = lookup_join(participants, bookings, ["deal_id"]).selectExpr(
        "consultant_id AS a", "anchor AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "consultant_id")

    consultant_totals = sum_by_key(
        ["consultant_id"],
        participants.selectExpr("consultant_id", f"{AMOUNT_CENTS} AS credit_cents"),
        bookings.selectExpr("anchor AS consultant_id", "booking_cents"),
    )
    with_components = lookup_join(consultant_totals, components, ["consultant_id"])
    members = materialize(
        with_columns(with_components, leader="coalesce(leader, consultant_id)")
    )
    groups = members.groupBy("leader").agg(
        *named_columns(
            group_id="min(consultant_id)",
            group_size="count(*)",
            group_credit=to_dollars("coalesce(sum(credit_cents), 0)"),
            group_booking=to_dollars("coalesce(sum(booking_cents), 0)"),
        )
    )
    return lookup_join(
        members.select("consultant_id", "leader"), groups, ["leader"]
    ).drop("leader")

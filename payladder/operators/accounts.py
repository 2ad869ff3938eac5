"""Convert results to payroll postings in whole cents, and break changes down by pay component."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payladder.functions.exact import (
    CENTS_PER_DOLLAR,
    to_cents,
    to_dollars,
    double,
    to_money_decimal,
)
from payladder.functions.expressions import literal, named_columns
from payladder.operators.measures import CONSULTANT_PERIOD_KEYS
from payladder.operators.payouts import COMPONENT_COLUMNS
from payladder.periods import PERIOD_KEYS
from payladder.relational.grouping import sum_by_key


def compute_ledger_differences(results: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the consultant periods where the amount due in ``results`` differs from the amount posted in ``ledger``.

    ``due_cents`` is the sum of the consultant's totals for the period, rounded half up after summing, and
    ``posted_cents`` is the adjustment to post. Null totals count as zero, and rows without a consultant are excluded.
    """
    due = results.filter("consultant_id IS NOT NULL").select(
        *CONSULTANT_PERIOD_KEYS, *named_columns(due=to_money_decimal("total_bonus"))
    )
    paid = ledger.select(
        *CONSULTANT_PERIOD_KEYS, *named_columns(paid_cents=to_cents("posted_amount"))
    )
    due_cents = f"coalesce(CAST(round(due, 2) * {CENTS_PER_DOLLAR} AS BIGINT), 0)"
    amount_columns = named_columns(
        due_cents=due_cents, posted_cents=f"{due_cents} - coalesce(paid_cents, 0)"
    )
    return (
        sum_by_key(CONSULTANT_PERIOD_KEYS, due, paid)
        .select(*CONSULTANT_PERIOD_KEYS, *amount_columns)
        .filter("posted_cents <> 0")
    )


def compute_new_balances(balances: DataFrame, differences: DataFrame) -> DataFrame:
    """Return each consultant's ``balance`` across all periods after posting ``differences``."""
    opening_balances = balances.select(
        "consultant_id", *named_columns(posted_cents=to_cents("balance"))
    )
    totals = sum_by_key(
        ["consultant_id"],
        opening_balances,
        differences.select("consultant_id", "posted_cents"),
    )
    return totals.select(
        "consultant_id", *named_columns(balance=to_dollars("posted_cents"))
    )


def build_ledger_postings(
    differences: DataFrame, balances: DataFrame, run_number: int
) -> DataFrame:
    """Build ledger rows, each with the consultant's closing balance for the run."""
    amount_columns = named_columns(
        due_amount=to_dollars("due_cents"), posted_amount=to_dollars("posted_cents")
    )
    return differences.join(balances, "consultant_id").select(
        *named_columns(run_number=f"{run_number:d}L"),
        "consultant_id",
        *PERIOD_KEYS,
        *amount_columns,
        "balance",
    )


def diff_pay_components(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per consultant, period and pay component that differs between two sets of results.

    Amounts are summed over the consultant's rows and left unrounded. Rows with a null total are unpaid and count as
    zero, so a consultant's changes add up to their posting, apart from rounding.
    """

    def select_components(results: DataFrame, prefix: str) -> DataFrame:
        payable = results.filter(
            "consultant_id IS NOT NULL AND total_bonus IS NOT NULL"
        )
        return payable.select(
            *CONSULTANT_PERIOD_KEYS,
            *named_columns(
                **{
                    f"{prefix}_{name}": to_money_decimal(name)
                    for name in COMPONENT_COLUMNS
                }
            ),
        )

    stack_args = ", ".join(
        f"{literal(name)}, nvl(old_{name}, 0), nvl(new_{name}, 0)"
        for name in COMPONENT_COLUMNS
    )
    totals = sum_by_key(
        CONSULTANT_PERIOD_KEYS,
        select_components(before, "old"),
        select_components(after, "new"),
    )
    components = totals.selectExpr(
        *CONSULTANT_PERIOD_KEYS,
        f"stack({len(COMPONENT_COLUMNS)}, {stack_args}) AS (component, old, new)",
    )
    output_columns = named_columns(
        amount_before=double("old"),
        amount_after=double("new"),
        change=double("new - old"),
    )
    return components.filter("old <> new").select(
        "consultant_id", *PERIOD_KEYS, "component", *output_columns
    )

"""Exact arithmetic on money and hours.

Both are stored as doubles, but bonuses change at thresholds, and a floating-point sum depends on the
order in which Spark adds the values: 300 entries of 20 minutes may not total exactly 100 hours. Money
is therefore summed as integer cents and time as integer milliseconds, with a single division at the end.
"""

from __future__ import annotations

from payladder.functions.expressions import Sql

CENTS_PER_DOLLAR = 100
MS_PER_HOUR = 3_600_000

# Represents any payout exactly: cents multiplied by a rate in integer basis points.
MONEY_TYPE = "DECIMAL(24, 6)"


def to_units(value: Sql, scale_factor: int) -> Sql:
    """Scale ``value`` and round it to the nearest integer. NaN and infinities become null."""
    return f"try_cast(({value}) * {scale_factor} + signum({value}) * 0.5 AS BIGINT)"


def from_units(units: Sql, scale_factor: int) -> Sql:
    return f"(({units}) / {scale_factor}D)"


def to_cents(amount: Sql) -> Sql:
    return to_units(amount, CENTS_PER_DOLLAR)


def to_dollars(amount_cents: Sql) -> Sql:
    return from_units(amount_cents, CENTS_PER_DOLLAR)


def to_millis(duration_hours: Sql) -> Sql:
    return to_units(duration_hours, MS_PER_HOUR)


def to_hours(duration_ms: Sql) -> Sql:
    return from_units(duration_ms, MS_PER_HOUR)


def to_money_decimal(payout: Sql) -> Sql:
    """Cast a stored payout to its exact decimal value, which may include fractions of a cent."""
    return f"CAST({payout} AS {MONEY_TYPE})"


def double(number: Sql) -> Sql:
    return f"CAST({number} AS DOUBLE)"


def to_wide_decimal(integer: Sql) -> Sql:
    """Cast an integer to a decimal to avoid overflow in multiplication."""
    return f"CAST({integer} AS DECIMAL(20, 0))"


def safe_divide(total: Sql, count: Sql) -> Sql:
    """Divide an exact total in a single step, returning a double, or null if the divisor is zero or null."""
    return f"try_divide({double(total)}, {count})"


def rounded_divide(numerator: Sql, denominator: Sql, scale: int = 1) -> Sql:
    """Round ``scale * numerator / denominator`` to the nearest integer, half away from zero; null if undefined."""
    rounding_offset = (
        f"IF(({numerator}) < 0, -1, 1) * abs({to_wide_decimal(denominator)})"
    )
    return f"(({to_wide_decimal(numerator)} * {2 * scale} + {rounding_offset}) DIV nullif({to_wide_decimal(denominator)} * 2, 0))"


def percent(part: Sql, total: Sql) -> Sql:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return from_units(rounded_divide(part, total, scale=10_000), 100)


def compare_ratio(
    numerator: Sql, denominator: Sql, operator: str, threshold: Sql
) -> Sql:
    """Compare an unrounded ratio of integers with a threshold; null if the ratio is undefined.

    A single division gives the double nearest to the true ratio. For totals of up to 14 digits, a ratio
    exactly at the threshold therefore compares equal, and one that is a cent or a millisecond short does not.
    """
    return f"({safe_divide(numerator, denominator)} {operator} {double(threshold)})"


def least_or_null(left: Sql, right: Sql) -> Sql:
    """Return the smaller of two values. Unlike ``least``, the result is null if either value is null."""
    return f"CASE WHEN {left} <= {right} THEN {left} WHEN {left} > {right} THEN {right} END"


def format_decimal(units: Sql, decimals: int) -> Sql:
    """Format ``units / 10**decimals`` with no exponent, trailing zeros or trailing point: 12000000, 10.5, -3."""
    decimal_str = f"CAST({to_wide_decimal(units)} * 1E-{decimals}BD AS STRING)"
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {decimal_str}))"

"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from payladder.functions.expressions import Sql, literal

WORKDAYS_PER_WEEK = 5

_MS_PER_DAY = 86_400_000
_EPOCH_MONDAY = "DATE '1970-01-05'"


def date_in_zone(timestamp: Sql, zone: str = "UTC") -> Sql:
    local_ms = f"unix_millis(from_utc_timestamp({timestamp}, {literal(zone)}))"
    return f"date_from_unix_date(CAST(floor({local_ms} / {_MS_PER_DAY}D) AS INT))"


def monday(day: Sql) -> Sql:
    """Return the Monday on or before ``day``."""
    return f"trunc({day}, 'week')"


def week_index(day: Sql) -> Sql:
    """Return the sequential index of the Monday-to-Sunday week containing ``day``, continuous across years."""
    return f"floor(datediff({day}, {_EPOCH_MONDAY}) / 7)"


def week_start_from_index(index: Sql) -> Sql:
    return f"date_add({_EPOCH_MONDAY}, CAST(7 * {index} AS INT))"


def workday_index(day: Sql, *, including: bool = False) -> Sql:
    """Return the number of workdays (Monday to Friday) before ``day``, counting five per ``week_index``."""
    days_into_week = f"pmod(datediff({day}, {_EPOCH_MONDAY}), 7) + {including:d}"
    return f"({WORKDAYS_PER_WEEK} * {week_index(day)} + least({days_into_week}, {WORKDAYS_PER_WEEK}))"


def period_columns(day: Sql) -> dict[str, Sql]:
    return {
        "year": f"CAST(year({day}) AS BIGINT)",
        "quarter": f"CAST(quarter({day}) AS BIGINT)",
    }


def week_columns(day: Sql) -> dict[str, Sql]:
    """Return the Monday, Friday and ISO number of the week of ``day``. Weekends fall after ``week_end_date``."""
    return {
        "week_start_date": monday(day),
        "week_end_date": f"date_add({monday(day)}, 4)",
        "week_number": f"CAST(weekofyear({day}) AS BIGINT)",
    }

"""Strict parsing of feed strings. Spark's casts are too lenient ('1e3', '2025-1-1'); malformed values become null."""

from __future__ import annotations

from payladder.functions.expressions import Sql, literal

_INTEGER_PATTERN = r" *[+-]?[0-9]{1,13} *"
_AMOUNT_PATTERN = r" *[+-]?[0-9]{1,13}(\.[0-9]+)? *"
_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
)


def parse_integer(text: Sql) -> Sql:
    return _cast_if_matches(text, _INTEGER_PATTERN, "BIGINT")


def parse_amount(text: Sql) -> Sql:
    return _cast_if_matches(text, _AMOUNT_PATTERN, "DOUBLE")


def parse_timestamp(text: Sql) -> Sql:
    """Parse an ISO 8601 timestamp. The UTC offset is required, so the session time zone has no effect."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "TIMESTAMP_LTZ")


def parse_local_date(timestamp_text: Sql) -> Sql:
    """Extract the local date without converting time zones: a deal closed late on 30 June in Lima belongs to June."""
    return f"try_cast(left({timestamp_text}, {len('yyyy-MM-dd')}) AS DATE)"


def _cast_if_matches(text: Sql, pattern: str, data_type: str) -> Sql:
    anchored_pattern = literal(rf"\A{pattern}\z")
    return f"CASE WHEN {text} RLIKE {anchored_pattern} THEN try_cast({text} AS {data_type}) END"

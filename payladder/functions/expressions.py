"""Helpers for composing Spark SQL expressions.

Pay rules expand to hundreds of comparisons. With ``Column`` objects, each comparison takes several
calls into the JVM, which adds seconds to every job; as a SQL string, a whole rule takes a single call.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Sql = str


def literal(value: str | int | Decimal | date | datetime | None) -> Sql:
    """Convert a Python value to an escaped SQL literal. Datetimes must be timezone-aware."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value).lower()
        case Decimal():
            return format(value.normalize(), "f")
        case datetime():
            if value.tzinfo is None:
                raise ValueError(f"{value} names no instant: give it a time zone")
            return f"TIMESTAMP_LTZ '{value.astimezone(UTC).isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            # Escape ${...} because Spark substitutes variables before parsing, even inside quotes.
            return (
                "'"
                + value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("${", "$\\u007B")
                + "'"
            )
    raise TypeError(f"No SQL literal for {type(value).__name__}")


def case_when(branches: Iterable[tuple[Sql, Sql]], otherwise: Sql = "NULL") -> Sql:
    """Build a CASE expression that returns the value of the first matching (condition, value) branch."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def first_matching_label(**conditions: Sql) -> Sql:
    """Return the name of the first true condition, or null if none matches."""
    return case_when(
        (condition, literal(label)) for label, condition in conditions.items()
    )


def all_not_null(columns: Iterable[Sql]) -> Sql:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def between(value: Sql, start: date | int | None, end: date | int | None) -> Sql:
    """Build an inclusive range predicate on ``value``. A ``None`` bound leaves that side unbounded."""
    predicates = [
        f"{value} {operator} {literal(bound)}"
        for operator, bound in ((">=", start), ("<=", end))
        if bound is not None
    ]
    return " AND ".join(predicates) or "true"


def named_columns(**expressions: Sql) -> list[Column]:
    """Build aliased columns for ``select``, ``groupBy`` or ``agg`` from ``name="expression"`` arguments."""
    return [F.expr(column) for column in _alias_expressions(expressions)]


def with_columns(rows: DataFrame, /, **expressions: Sql) -> DataFrame:
    """Append columns given as ``name="expression"``, dropping any existing columns with the same names."""
    replaced_cols = ", ".join(
        f"`{name}`" for name in rows.columns if name in expressions
    )
    return rows.selectExpr(
        f"* EXCEPT ({replaced_cols})" if replaced_cols else "*",
        *_alias_expressions(expressions),
    )


def with_columns_no_pushdown(rows: DataFrame, /, **expressions: Sql) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Predicate pushdown inlines projected expressions into the filter, which would repeat a parse or
    a search for every reference to its result. Wrapping the expressions in a generator prevents this.
    """
    return rows.selectExpr(
        "*", f"inline(array(struct({', '.join(_alias_expressions(expressions))})))"
    )


def _alias_expressions(expressions: Mapping[str, Sql]) -> list[Sql]:
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]

"""Pay periods. A row's stored (year, quarter) determines its period, regardless of its date columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from payladder.functions.expressions import Sql, all_not_null, literal
from payladder.relational.joins import lookup_join

PERIOD_KEYS = ("year", "quarter")

# Maximum number of periods to collect and inline in query plans for partition pruning. Larger sets use a PeriodTable.
MAX_PERIODS = 50_000


class Period(NamedTuple):
    """A calendar quarter. Either field can be null in stored rows."""

    year: int | None
    quarter: int | None

    @classmethod
    def containing(cls, day: date) -> Period:
        return cls(day.year, (day.month + 2) // 3)

    @property
    def first_day(self) -> date:
        return date(self.year, 3 * self.quarter - 2, 1)


@dataclass(frozen=True)
class PeriodTable(Collection[Period]):
    """A DataFrame-backed set of periods that is too large to collect, so queries join to it instead."""

    rows: DataFrame

    def __iter__(self) -> Iterator[Period]:
        """Yield periods oldest first, fetching them in pages of at most ``MAX_PERIODS``."""
        for offset in range(0, len(self), MAX_PERIODS):
            yield from map(
                Period._make,
                self.rows.orderBy(*PERIOD_KEYS)
                .offset(offset)
                .limit(MAX_PERIODS)
                .collect(),
            )

    def __len__(self) -> int:
        return self.rows.count()

    def __contains__(self, period: object) -> bool:
        return isinstance(period, Period) and not within(self.rows, [period]).isEmpty()


def get_distinct_periods(rows: DataFrame) -> Collection[Period]:
    """Return the distinct periods in ``rows``, oldest first."""
    periods_df = rows.select(*PERIOD_KEYS).distinct()
    collected = periods_df.orderBy(*PERIOD_KEYS).limit(MAX_PERIODS + 1).collect()
    return (
        [Period(*row) for row in collected]
        if len(collected) <= MAX_PERIODS
        else PeriodTable(periods_df)
    )


def as_periods(spark: SparkSession, periods: list[Period]) -> Collection[Period]:
    """Return already distinct ``periods`` unchanged, or as a ``PeriodTable`` if there are too many to inline."""
    if len(periods) <= MAX_PERIODS:
        return periods
    return PeriodTable(
        spark.createDataFrame(list(map(tuple, periods)), "year BIGINT, quarter BIGINT")
    )


def get_calendar_periods(calendar: DataFrame) -> Collection[Period]:
    """Return the payable periods: all calendar periods with a non-null year and quarter, active or superseded."""
    periods_df = calendar.filter(all_not_null(PERIOD_KEYS)).select(*PERIOD_KEYS)
    # Deduplicate a typically sized calendar on the driver to avoid a shuffle.
    rows = periods_df.limit(MAX_PERIODS + 1).collect()
    return (
        sorted({Period(*row) for row in rows})
        if len(rows) <= MAX_PERIODS
        else get_distinct_periods(periods_df)
    )


def within(rows: DataFrame, periods: Iterable[Period] | None) -> DataFrame:
    """Filter ``rows`` to ``periods`` (``None`` keeps all rows), using partition pruning where possible."""
    if isinstance(periods, PeriodTable):
        return lookup_join(rows, periods.rows, PERIOD_KEYS, "semi", nulls_match=True)
    return rows if periods is None else rows.filter(_period_predicate(periods))


def outside(rows: DataFrame, periods: Iterable[Period]) -> DataFrame:
    return rows.filter(f"({_period_predicate(periods)}) IS NOT TRUE")


def filter_periods_from(first: Period, periods: Iterable[Period]) -> list[Period]:
    """Return the periods from ``first`` onward, excluding any with a null year or quarter."""
    return [period for period in periods if None not in period and period >= first]


def cross_join_periods(rows: DataFrame, periods: Iterable[Period]) -> DataFrame:
    """Repeat every row once per distinct period. In-memory periods are inlined to avoid a join or shuffle."""
    if isinstance(periods, PeriodTable):
        return rows.join(periods.rows)
    period_structs = ", ".join(
        f"struct({literal(year)}, {literal(quarter)})"
        for year, quarter in dict.fromkeys(periods)
    )
    return rows.selectExpr(
        "*",
        f"inline(CAST(array({period_structs}) AS ARRAY<STRUCT<year: BIGINT, quarter: BIGINT>>))",
    )


def _period_predicate(periods: Iterable[Period]) -> Sql:
    quarters_by_year = defaultdict(list)
    for year, quarter in periods:
        quarters_by_year[year].append(quarter)
    predicates = [
        f"({_in_predicate('year', [year])} AND {_in_predicate('quarter', quarters)})"
        for year, quarters in quarters_by_year.items()
    ]
    return " OR ".join(predicates) or "false"


def _in_predicate(column: str, values: Collection[int | None]) -> Sql:
    predicates = [f"{column} IS NULL"] if None in values else []
    if non_null_literals := [literal(value) for value in values if value is not None]:
        predicates.append(f"{column} IN ({', '.join(non_null_literals)})")
    return f"({' OR '.join(predicates)})"

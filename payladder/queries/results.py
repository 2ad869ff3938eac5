"""Payout results for queries, calculated on demand or optionally read from the results table."""

from __future__ import annotations

from collections.abc import Callable, Collection
from heapq import nlargest

from pyspark.sql import DataFrame, SparkSession

from payladder.jobs.calculation import report_with_stored_plans
from payladder.operators.payouts import quarterly_bonuses
from payladder.periods import Period
from payladder.plans import DEFAULT_PLAN, Plan
from payladder.queries.defaults import CLOSE_TIME
from payladder.sources import Warehouse
from payladder.sources.schemas import RESULTS


class Results:
    """Payouts under ``plan`` for the tables at ``location``, or the last persisted results if ``stored`` is set.

    Stored results have their own plans, so passing ``plan`` as well raises an error instead of being silently ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        plan: Plan | None = None,
        stored: bool = False,
    ) -> None:
        if stored and plan is not None:
            raise ValueError(
                "A plan cannot be applied to stored results: calculate with it, or leave it out"
            )
        self._warehouse = Warehouse(spark, location).as_of()
        self._stored = stored
        self._plan = plan or DEFAULT_PLAN

    def of(self, period: Period | None = None) -> DataFrame:
        """Return the results for ``period``, or for all periods if it is None."""
        if self._stored:
            return self._warehouse.read(RESULTS, period)
        calendar_periods = self._warehouse.periods()
        return self._calculate(
            calendar_periods
            if period is None
            else [period] if period in calendar_periods else []
        )

    def recent(self) -> DataFrame:
        """Return results that include each consultant's latest record.

        A calculation covers every eligible consultant in every period, so only the last period needs calculating.
        """
        return (
            self.of()
            if self._stored
            else self._calculate(nlargest(1, self._warehouse.periods()))
        )

    def judge(
        self, results_df: DataFrame, report_fn: Callable[[DataFrame, Plan], DataFrame]
    ) -> DataFrame:
        """Apply a plan-dependent ``report_fn``, using the plan that each row was calculated with."""
        return (
            report_with_stored_plans(self._warehouse, results_df, report_fn)
            if self._stored
            else report_fn(results_df, self._plan)
        )

    def _calculate(self, periods: Collection[Period]) -> DataFrame:
        return quarterly_bonuses(
            self._warehouse.pay_inputs(), periods, self._plan, run_time=CLOSE_TIME
        )

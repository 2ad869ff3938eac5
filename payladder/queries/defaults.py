"""Default quarter-close time, date and period for queries."""

from datetime import UTC, datetime

from payladder.periods import Period

CLOSE_TIME = datetime(2025, 6, 30, 18, tzinfo=UTC)
CLOSE_DATE = CLOSE_TIME.date()
CLOSE_PERIOD = Period.containing(CLOSE_DATE)
MONTH_ENDS = (
    CLOSE_TIME.replace(month=4),
    CLOSE_TIME.replace(month=5, day=31),
    CLOSE_TIME,
)

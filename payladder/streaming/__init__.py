"""Structured Streaming jobs that update warehouse tables as files arrive.

Payouts must include a timesheet however late it arrives, so no job sets a watermark or drops late
data. Each micro-batch is applied idempotently, so restarting from the checkpoint neither loses nor
duplicates data.
"""

from payladder.streaming.runner import Schedule

__all__ = ["Schedule"]

"""Duration and date expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketgauge.functions.columns import ColumnOrName

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
RUSHED_THRESHOLD_MINUTES = 10


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def periods_since_epoch(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Return the number of whole periods of ``period_micros`` microseconds since the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, period_micros), F.lit(period_micros)
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        periods_since_epoch(timestamp, MICROS_PER_DAY).cast("int")
    )


def interview_minutes() -> Column:
    """Return the interview duration in minutes, or null if a timestamp is missing or the duration is not positive."""
    micros = micros_between("started_at", "ended_at")
    return F.when(micros > 0, micros / MICROS_PER_MINUTE)


def is_rushed() -> Column:
    return interview_minutes() < RUSHED_THRESHOLD_MINUTES

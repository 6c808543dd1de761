"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

``timestampdiff`` and ``date_trunc`` convert through the session time zone and give incorrect
results around DST transitions. Subtraction and interval arithmetic are unaffected.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Offsets from the minimum timestamp are non-negative, so integer division rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def moment(time: datetime | str | None) -> Column:
    """Convert a time such as ``2026-03-16 12:00:00`` to a TIMESTAMP_NTZ literal."""
    return F.lit(time and str(time)).cast("timestamp_ntz")


def micros(ts: str) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01."""
    return F.expr(f"({ts} - {_ORIGIN}) div {_MICROSECOND}")


def elapsed_micros(start: str, end: str) -> Column:
    """Return microseconds from ``start`` to ``end``: 0 if negative, null if either is null."""
    return F.expr(f"if({end} < {start}, 0, ({end} - {start}) div {_MICROSECOND})")


def period_number(ts: str, seconds: int) -> Column:
    """Return the index of the clock-aligned tumbling window of ``seconds`` that contains ``ts``."""
    return F.expr(f"({ts} - {_ORIGIN}) div INTERVAL '{seconds}' SECOND")


def period_start(period_index: str, seconds: int) -> Column:
    """Return the start timestamp of a period indexed by `period_number`."""
    return F.expr(f"{_ORIGIN} + INTERVAL '{seconds}' SECOND * ({period_index})")


def day_of(ts: str = "ts") -> Column:
    return F.expr(f"CAST({ts} AS DATE) AS day")


def week_of(ts: str = "ts") -> Column:
    """Return the Monday of the calendar week that contains ``ts``."""
    return F.expr(f"date_sub(CAST({ts} AS DATE), weekday(CAST({ts} AS DATE)))")

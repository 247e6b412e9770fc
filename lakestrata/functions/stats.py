"""Time differences as numbers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

def micros_between(start: str | Column, end: str | Column) -> Column:
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """end minus start in seconds with fractions; NULL when either time is NULL."""
    return micros_between(start, end).cast("double") / F.lit(1_000_000.0)


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """end minus start in whole seconds, rounded down (toward negative infinity)."""
    micros = micros_between(start, end)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")

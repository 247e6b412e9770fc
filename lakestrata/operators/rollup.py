"""Daily roll-up of observations, shared by the daily marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def measure(kind: str, column: str) -> Column:
    if kind == "count":
        return F.count(F.lit(1))
    if kind == "mean":
        return F.avg(column)
    if kind == "min":
        return F.min(column)
    if kind == "max":
        return F.max(column)
    raise ValueError(f"unknown measure {kind!r}")


def daily_rollup(df: DataFrame, keys: Sequence[str], day: str, day_name: str,
                 measures: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Group by `keys`, one of which is `day_name`, the calendar day of the time column `day`.

    `measures` are (output name, kind, input column) with kind count, mean, min or max. NULL
    key values are group values. Output columns are the keys in the given order, then the
    measures. The aggregation is partial-then-final, so each map task ships one row per group.
    """
    if day_name not in keys:
        raise ValueError(f"keys must include the day column {day_name!r}")
    grouped = df.withColumn(day_name, F.col(day).cast("date"))
    return grouped.groupBy(*keys).agg(*[measure(kind, col).alias(name) for name, kind, col in measures])

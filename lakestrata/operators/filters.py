"""Row filters and derived day columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def drop_incomplete(df: DataFrame, cols: Sequence[str] = ("metric_name", "metric_value", "observed_at")) -> DataFrame:
    """Keep rows whose columns are all non-NULL. NaN is a value and stays (unlike dropna)."""
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond) if cond is not None else df


def select_series(df: DataFrame, dataset: str, metric: str | None = None) -> DataFrame:
    """Exact, case-sensitive filter on dataset and optionally metric name."""
    cond = F.col("dataset") == F.lit(dataset)
    if metric is not None:
        cond = cond & (F.col("metric_name") == F.lit(metric))
    return df.where(cond)


def with_day(df: DataFrame, ts: str = "observed_at", name: str = "metric_date") -> DataFrame:
    """Calendar day of an event time (a late row counts on its event's day)."""
    return df.withColumn(name, F.col(ts).cast("date"))

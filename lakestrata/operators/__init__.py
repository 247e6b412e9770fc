"""Generic DataFrame → DataFrame operators; they take column names and work on any table."""

from lakestrata.operators.dedup import LATEST_VERSION_ORDER, dedup_latest
from lakestrata.operators.filters import drop_incomplete, select_series, with_day
from lakestrata.operators.rollup import daily_rollup

__all__ = ["LATEST_VERSION_ORDER", "dedup_latest", "drop_incomplete", "select_series", "with_day",
           "daily_rollup"]

"""Column expressions built from Spark built-ins; each returns a Column."""

from lakestrata.functions.keys import surrogate_key
from lakestrata.functions.stats import seconds_between, whole_seconds_between

__all__ = ["surrogate_key", "seconds_between", "whole_seconds_between"]

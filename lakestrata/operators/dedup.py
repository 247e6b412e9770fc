"""Latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

# Version order of a record, newest first: load time, then event time, then every remaining
# envelope column so that the winner never depends on partitioning or retries. NULL ranks
# below any value and NaN above every number, as Spark orders them.
LATEST_VERSION_ORDER = (
    "loaded_at",
    "observed_at",
    "raw_payload",
    "metric_value",
    "metric_name",
    "location_name",
    "source",
    "dataset",
    "ingestion_date",
)

_RANK = "__version_rank"


def latest_first(order_by: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in order_by]


def dedup_latest(df: DataFrame, keys: Sequence[str] = ("record_hash",),
                 order_by: Sequence[str] = LATEST_VERSION_ORDER) -> DataFrame:
    """Keep the first row per key under `order_by` (each column descending, NULLs last).

    All NULL keys form one group. Columns absent from the frame are left out of the order.
    The plan is a single hash exchange on the keys: Spark turns `row_number() == 1` into a
    group limit that also runs before the shuffle, so each map task sends at most one row per
    key and a hot key cannot flood one reducer.
    """
    present = set(df.columns)
    order = [c for c in order_by if c in present and c not in keys]
    window = Window.partitionBy(*keys).orderBy(*latest_first(order))
    return (
        df.withColumn(_RANK, F.row_number().over(window))
        .where(F.col(_RANK) == 1)
        .drop(_RANK)
    )

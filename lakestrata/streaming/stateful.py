"""Streams that keep a state per key in Spark's state store: hourly weather, and silent gauges.

What a micro-batch has to say is written to a folder named after it, so that a repeated
micro-batch replaces only itself.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lakestrata.functions.text import name_normal_form
from lakestrata.operators.dedup import LATEST_VERSION_ORDER, dedup_latest
from lakestrata.operators.filters import select_series
from lakestrata.plans import models as M
from lakestrata.plans.series import hour_of

HOUR = ("source", "location_name", "metric_name", "observed_hour")
OPEN_DAYS = 2
SILENCE = dt.timedelta(hours=24)
SILENCES = "gauge string, first_at timestamp, last_at timestamp, since array<timestamp>, resumed array<timestamp>"


def _written_by_batch(df: DataFrame, folder: str, checkpoint: str, mode: str = "append") -> StreamingQuery:
    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/micro_batch={number}")

    return df.writeStream.foreachBatch(write).outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


# Hourly weather --------------------------------------------------------------------------------

def hourly_weather_stream(stream: DataFrame, folder: str, checkpoint: str) -> list[StreamingQuery]:
    """Hourly weather means, each written once, when no reading can change it any more.

    Records must arrive in the order of their landing days. A reading counts if it lands at most
    two days after the day it was taken; those that land later are set aside. The state holds the
    newest version of each record until its day is over and closed, then lets it go. A row of any
    dataset that lands some days later closes all hours before it.
    """
    taken = F.col("observed_at").cast("date")
    weather = select_series(stream, M.WEATHER).where("metric_name IS NOT NULL AND observed_at IS NOT NULL").withColumn(
        "observed_hour", hour_of(F.col("observed_at")))
    late = F.date_diff("ingestion_date", taken) > OPEN_DAYS
    # A wrong date in the future must not close the hours of today.
    closing = F.date_add(F.least(taken, F.col("ingestion_date")), OPEN_DAYS + 1).cast("timestamp")
    timely = weather.where(~late).withColumn("closes_at", closing).withWatermark("closes_at", f"{OPEN_DAYS + 1} days")
    newest = timely.groupBy("closes_at", *HOUR, "record_hash").agg(F.max(F.struct(*LATEST_VERSION_ORDER)).alias("version"))
    value = F.col("version.metric_value")
    hours = newest.groupBy("closes_at", *HOUR).agg(F.count(value).alias("readings_count"), F.avg(value).alias("mean_value"))
    return [_written_by_batch(hours, f"{folder}/hours", f"{checkpoint}/hours"),
            _written_by_batch(weather.where(late), f"{folder}/late", f"{checkpoint}/late")]


def hourly_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The closed hours written so far, with the number of late rows of each; repeated rows count once."""
    late = spark.read.parquet(f"{folder}/late").drop("micro_batch").distinct().groupBy(*HOUR).agg(F.count(F.lit(1)).alias("late_count"))
    hours = spark.read.parquet(f"{folder}/hours").withColumn("late_count", F.lit(0).cast("long"))
    both = hours.select(*HOUR, "readings_count", "mean_value", "late_count").unionByName(late, allowMissingColumns=True)
    return both.groupBy(*HOUR).agg(
        F.coalesce(F.sum("readings_count"), F.lit(0)).alias("readings_count"),
        (F.sum(F.col("mean_value") * F.col("readings_count")) / F.nullif(F.sum("readings_count"), F.lit(0))).alias("mean_value"),
        F.sum("late_count").alias("late_count"))


# Silent gauges ---------------------------------------------------------------------------------

def _update_silences(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the first and last sign of life of a gauge and the silences between them."""
    times = sorted({time.to_pydatetime() for batch in batches for time in batch["observed_at"]})
    first, last, since, resumed = state.get if state.exists else (times[0], times[0], [], [])
    since, resumed = list(since), list(resumed)
    for time in times:
        if time > last:
            before, after, place = last, time, len(since)
            last = time
            gaps = [(before, after)]
        elif time < first:
            gaps, place, first = [(time, first)], 0, time
        else:
            place = bisect_left(since, time) - 1
            if place < 0 or not since[place] < time < resumed[place]:
                continue
            gaps = [(since.pop(place), time), (time, resumed.pop(place))]
        gaps = [gap for gap in gaps if gap[1] - gap[0] > SILENCE]
        since[place:place] = [gap[0] for gap in gaps]
        resumed[place:place] = [gap[1] for gap in gaps]
    state.update((first, last, since, resumed))
    yield pd.DataFrame({"gauge": [key[0]], "first_at": [first], "last_at": [last], "since": [since], "resumed": [resumed]})


def gauge_stream(stream: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Follow the signs of life of every river gauge, in any order of arrival.

    The state of a gauge is its silences, not its readings. A late reading shortens, splits or
    ends a silence that has been reported already.
    """
    readings = select_series(stream, "river_level_sample").where("observed_at IS NOT NULL AND metric_value IS NOT NULL").select(
        name_normal_form("location_name").alias("gauge"), F.col("observed_at").cast("timestamp").alias("observed_at")).where("gauge <> ''")
    kept = SILENCES.removeprefix("gauge string, ")
    silences = readings.groupBy("gauge").applyInPandasWithState(_update_silences, SILENCES, kept, "update", GroupStateTimeout.NoTimeout)
    return _written_by_batch(silences, folder, checkpoint, "update")


def gauge_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Every silence of over a day as known so far; resumed_at is NULL while a gauge is still silent.

    A gauge is silent if its last reading is over a day older than the newest reading of all.
    """
    known = dedup_latest(spark.read.parquet(folder), ("gauge",), ("micro_batch",))
    newest = known.agg(F.max("last_at").alias("newest"))
    ended = known.select("gauge", F.explode(F.arrays_zip("since", "resumed")).alias("s")).select("gauge", "s.since", "s.resumed")
    still = known.join(F.broadcast(newest), F.col("newest") > F.col("last_at") + F.make_dt_interval(days=F.lit(1))).select(  # one row
        "gauge", F.col("last_at").alias("since"), F.lit(None).cast("timestamp").alias("resumed"))
    return ended.union(still).select("gauge", F.col("since").cast("timestamp_ntz").alias("silent_since"),
                                     F.col("resumed").cast("timestamp_ntz").alias("resumed_at"))

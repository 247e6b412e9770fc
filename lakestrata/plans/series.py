"""Time-series views of the Silver observations: hourly wide weather and latest macro values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from lakestrata.functions.text import name_normal_form
from lakestrata.operators.asof import latest_before
from lakestrata.operators.filters import select_series
from lakestrata.plans import models as M

WEATHER_METRICS = ("temperature_celsius", "wind_speed", "precipitation_mm", "relative_humidity")


def hour_of(time: Column) -> Column:
    """Start of the hour of a time without zone, whatever the session's zone."""
    return F.make_timestamp_ntz(F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0))


def weather_hourly_wide(observations: DataFrame, metrics: tuple[str, ...] = WEATHER_METRICS) -> DataFrame:
    """One row per source, location and hour with the mean of each weather metric.

    A conditional aggregate per metric pivots in the same single aggregation (no pivot pass
    to discover values), and other metrics are filtered out before the shuffle.
    """
    weather = observations.where((F.col("dataset") == M.WEATHER) & F.col("metric_name").isin(*metrics))
    hourly = weather.withColumn("observed_hour", hour_of(F.col("observed_at")))
    return hourly.groupBy("source", "location_name", "observed_hour").agg(
        *[F.avg(F.when(F.col("metric_name") == m, F.col("metric_value"))).alias(m) for m in metrics],
        F.count(F.lit(1)).alias("observations_count"),
    )


def macro_latest_values(observations: DataFrame) -> DataFrame:
    """Latest value of each macro series per location: newest event, then load, then value.

    The row is chosen by `max` over a struct ordered by those columns, an aggregate that runs
    partially in each task, so only one candidate per series and task is shuffled.
    """
    macro = observations.where(F.col("dataset") == M.MACRO)
    pick = F.max(F.struct("observed_at", "loaded_at", "metric_value"))
    return macro.groupBy("source", "metric_name", "location_name").agg(
        pick.alias("latest"), F.count(F.lit(1)).alias("observations_count")
    ).select("source", "metric_name", "location_name", F.col("latest.observed_at").alias("latest_observed_at"),
             F.col("latest.metric_value").alias("latest_value"), "observations_count")


def weather_hourly_regular(observations: DataFrame, metrics: tuple[str, ...] = WEATHER_METRICS, most_filled: int = 6) -> DataFrame:
    """Hourly means of every city and weather metric without holes between the first and last hour.

    Gaps of up to `most_filled` hours are filled along the straight line between their ends;
    longer ones have NULL. Spellings of a city that differ in case, outer blanks or Unicode
    composition count as one city; they are compared after a first aggregation.
    """
    measured = select_series(observations, M.WEATHER).where(F.col("metric_name").isin(*metrics) & ~F.isnan("metric_value"))
    by_name = measured.groupBy("source", "location_name", "metric_name", hour_of(F.col("observed_at")).alias("hour")).agg(
        F.sum("metric_value").alias("total"), F.count("metric_value").alias("count"))
    named = by_name.withColumn("city", name_normal_form("location_name")).where("city <> ''")
    hourly = named.groupBy("source", "city", "metric_name", "hour").agg((F.sum("total") / F.sum("count")).alias("value"))

    series = Window.partitionBy("source", "city", "metric_name").orderBy("hour")
    steps = F.coalesce(F.timestamp_diff("HOUR", "hour", "next_hour"), F.lit(1))
    spread = hourly.withColumn("next_hour", F.lead("hour").over(series)).withColumn("next_value", F.lead("value").over(series)).select(
        "*", steps.alias("steps"), F.explode(F.sequence(F.lit(0).cast("long"), steps - 1)).alias("step"))
    value, step = F.col("value"), F.col("step")
    return spread.select(
        "source", "city", "metric_name", (F.col("hour") + F.make_dt_interval(hours=step.cast("int"))).alias("observed_hour"),
        F.when(step == 0, value).when(F.col("steps") <= most_filled + 1, value + (F.col("next_value") - value) * step / F.col("steps"))
        .alias("metric_value"),
        F.when(step == 0, "measured").when(F.col("steps") <= most_filled + 1, "filled").otherwise("missing").alias("status"))


def air_quality_with_weather(observations: DataFrame) -> DataFrame:
    """Every air quality reading with the temperature and wind speed last measured at its location."""
    readings = select_series(observations, "air_quality_sample").select(
        "record_hash", "source", "location_name", "observed_at", "metric_name", "metric_value")
    newest = F.struct("loaded_at", "metric_value")
    wanted = {"temperature": "temperature_celsius", "wind": "wind_speed"}
    weather = select_series(observations, M.WEATHER).where(F.col("metric_name").isin(*wanted.values())).groupBy(
        "location_name", "observed_at").agg(*[F.max(F.when(F.col("metric_name") == metric, newest)).metric_value.alias(name)
                                              for name, metric in wanted.items()])
    found = latest_before(readings, weather, "location_name", "observed_at", list(wanted), F.date_format("observed_at", "yyyyMM"))
    return found.select(*readings.columns, F.col("temperature.value").alias("temperature_celsius"),
                        F.col("temperature.at").alias("temperature_observed_at"), F.col("wind.value").alias("wind_speed"),
                        F.col("wind.at").alias("wind_observed_at"))


def weather_hourly_regular_job(spark, folder):
    return weather_hourly_regular(M.observations_from(spark, folder))


def air_quality_with_weather_job(spark, folder):
    return air_quality_with_weather(M.observations_from(spark, folder))


def weather_hourly_wide_job(spark, folder):
    return weather_hourly_wide(M.observations_from(spark, folder))


def macro_latest_values_job(spark, folder):
    return macro_latest_values(M.observations_from(spark, folder))

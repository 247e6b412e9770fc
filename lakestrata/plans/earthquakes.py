"""Earthquake sequences: aftershocks and the stronger events near them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakestrata.operators.dedup import dedup_latest
from lakestrata.plans import models as M
from lakestrata.plans.payloads import flatten_earthquake_payloads
from lakestrata.session import fresh_workspace

EARTH_KM = 6371.0


def distance_km(a: dict[str, Column], b: dict[str, Column]) -> Column:
    """Distance along the surface between two points given by x, y and z on the unit sphere."""
    chord = F.sqrt(sum((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in "xyz"))
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), chord / 2))


def sound_events(flattened: DataFrame) -> DataFrame:
    """The newest version of each event, if it has a magnitude, a time and a place on Earth."""
    newest = dedup_latest(flattened.where("event_id IS NOT NULL"), ("event_id",), ("loaded_at", "record_hash"))
    return newest.where("magnitude IS NOT NULL AND event_time IS NOT NULL AND latitude BETWEEN -90 AND 90 "
                        "AND longitude BETWEEN -180 AND 180")


def strongest_before(events: DataFrame, most_km: float, most_days: int) -> DataFrame:
    """Per event_id the strongest of the stronger events shortly before it and near to it, as `main`.

    Space is cut into cubes as wide as the greatest distance, so that two near events lie in the
    same or in neighbouring cubes, also across the 180th meridian and at the poles. Time is cut
    likewise. Only events of such cells are compared.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    width = most_km / EARTH_KM * 1.001
    placed = events.select("event_id", "event_time", "magnitude", (F.cos(lat) * F.cos(lon)).alias("x"),
                           (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    placed = placed.select("*", *[F.floor((F.col(axis) + 1) / width).alias(f"cell_{axis}") for axis in "xyz"],
                           F.floor(F.unix_date(F.col("event_time").cast("date")) / most_days).alias("span"))

    later = placed.withColumn("span", F.explode(F.array(F.col("span"), F.col("span") - 1)))
    for cell in ("cell_x", "cell_y", "cell_z"):
        later = later.withColumn(cell, F.explode(F.array(F.col(cell) - 1, F.col(cell), F.col(cell) + 1)))
    # Most neighbouring cubes lie wholly above or below the Earth's surface and hold no events.
    centre = F.sqrt(sum(F.pow((F.col(f"cell_{axis}") + 0.5) * width - 1, F.lit(2)) for axis in "xyz"))
    later = later.where(F.abs(centre - 1) <= width * 0.87)
    main = placed.select(*[F.col(c).alias(f"main_{c}") for c in ("event_id", "event_time", "magnitude", "x", "y", "z")],
                         "cell_x", "cell_y", "cell_z", "span")
    km = distance_km({axis: F.col(axis) for axis in "xyz"}, {axis: F.col(f"main_{axis}") for axis in "xyz"})
    # Spark's size estimate leaves out that each event is repeated for many cells, so it would broadcast them all.
    near = later.hint("merge").join(main, ["cell_x", "cell_y", "cell_z", "span"]).where(
        (F.col("main_magnitude") > F.col("magnitude")) & (F.col("main_event_time") < F.col("event_time"))
        & (F.col("main_event_time") >= F.col("event_time") - F.make_dt_interval(days=F.lit(most_days)))).withColumn("km", km)
    return near.where(F.col("km") <= most_km).groupBy("event_id").agg(
        F.min(F.struct((-F.col("main_magnitude")).alias("order"), "main_event_time", "main_event_id", "km")).alias("main"))


def aftershocks(events: DataFrame, most_km: float = 100.0, most_days: int = 30) -> DataFrame:
    """Each event with the strongest of the stronger events shortly before it and near to it.

    `events` is a written table with event_id (unique), event_time, magnitude, latitude and longitude.
    Equally strong main events go by the earlier time, then the smaller id. Events of one place,
    time and magnitude have the same main event, which is looked for once.
    """
    spark, alike = events.sparkSession, ["event_time", "magnitude", "latitude", "longitude"]
    unlike = events.groupBy(*alike).agg(F.min("event_id").alias("event_id"))
    found = fresh_workspace(spark, "main-events")
    unlike.join(strongest_before(unlike, most_km, most_days), "event_id").select(
        *alike, "main.main_event_id", F.col("main.km").alias("distance_km")).write.parquet(found)

    matched = events.join(spark.read.parquet(found), alike, "left")
    counts = matched.where("main_event_id IS NOT NULL").groupBy(F.col("main_event_id").alias("event_id")).agg(
        F.count(F.lit(1)).alias("aftershocks_count"))
    return matched.join(counts, "event_id", "left").select(
        "event_id", *alike, "main_event_id", "distance_km", F.coalesce("aftershocks_count", F.lit(0)).alias("aftershocks_count"))


def earthquake_aftershocks_job(spark: SparkSession, folder: str) -> DataFrame:
    """The sequences of all earthquakes, from the payloads of their latest records."""
    events = fresh_workspace(spark, "earthquakes")
    sound_events(flatten_earthquake_payloads(M.raw_contract(M.raw_records(spark, folder)))).write.parquet(events)
    return aftershocks(spark.read.parquet(events))

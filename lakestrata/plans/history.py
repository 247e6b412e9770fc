"""What changed between states of the lake: observations per landing day, marts, rule results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lakestrata.contract import ENVELOPE_COLUMNS
from lakestrata.operators.dedup import LATEST_VERSION_ORDER
from lakestrata.plans import models as M
from lakestrata.session import fresh_workspace
from lakestrata.sources.tables import Lakehouse

# Series of each daily mart: dataset and metric; None is every metric of the dataset.
MART_SERIES = {
    "gold_environment_city_daily": (M.WEATHER, "temperature_celsius"),
    "gold_earthquake_summary_daily": (M.EARTHQUAKE, "magnitude"),
    "gold_macro_indicators_daily": (M.MACRO, None),
}
GROUP = ("mart_name", "source", "dataset", "location_name", "metric_name", "metric_date")


def observation_changes(raw: DataFrame) -> DataFrame:
    """Per landing day, how many observations its rows added, replaced or removed.

    The newest version of each record within a day is a maximum, found partly in each task.
    Of these few rows per record, a running maximum over the days gives the version held after
    each day, so even the records without a hash, which count as one, are one row a day.
    """
    version = F.struct(*[c for c in LATEST_VERSION_ORDER])
    newest = raw.groupBy("record_hash", "ingestion_date").agg(F.max(version).alias("version"))
    days = Window.partitionBy("record_hash").orderBy("ingestion_date")
    held = newest.withColumn("held", F.max("version").over(days.rowsBetween(Window.unboundedPreceding, 0)))
    complete = F.col("held.metric_name").isNotNull() & F.col("held.metric_value").isNotNull() & F.col("held.observed_at").isNotNull()
    observed = held.withColumn("now", F.when(complete, F.col("held").dropFields("raw_payload")))
    changes = observed.withColumn("before", F.lag("now").over(days))
    now, before = F.col("now"), F.col("before")

    def count(condition: Column) -> Column:
        return F.count_if(condition).cast("long")

    return changes.groupBy("ingestion_date").agg(
        count(before.isNull() & now.isNotNull()).alias("added_count"),
        count(before.isNotNull() & now.isNotNull() & ~now.eqNullSafe(before)).alias("replaced_count"),
        count(before.isNotNull() & now.isNull()).alias("removed_count"))


def event_history(raw: DataFrame) -> DataFrame:
    """Every version of each record with the landing days on which it was the latest.

    valid_from is the day it landed and valid_to the landing day that replaced it, NULL for the
    current version. Versions that never were the latest at the end of a day have no row.
    """
    newest = raw.groupBy("record_hash", "ingestion_date").agg(F.max(F.struct(*LATEST_VERSION_ORDER)).alias("version"))
    days = Window.partitionBy("record_hash").orderBy("ingestion_date")
    latest = F.max("version").over(days.rowsBetween(Window.unboundedPreceding, 0))
    held = newest.withColumn("latest", latest).where("version = latest")
    return held.withColumn("valid_to", F.lead("ingestion_date").over(days)).select(
        *[F.col(c if c == "record_hash" else f"version.{c}").alias(c) for c in ENVELOPE_COLUMNS],
        F.col("ingestion_date").alias("valid_from"), "valid_to")


def events_as_of(history: DataFrame, day: str) -> DataFrame:
    """The latest version of every record as it stood after a landing day."""
    then = F.lit(day).cast("date")
    return history.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then))).select(
        *ENVELOPE_COLUMNS)


def _mart_values(observations: DataFrame) -> DataFrame:
    """The observations of the three daily marts, with the group of each."""
    parts = []
    for mart, (dataset, metric) in MART_SERIES.items():
        series = (F.col("dataset") == dataset) & (F.lit(True) if metric is None else F.col("metric_name") == metric)
        parts.append(observations.where(series).withColumn("mart_name", F.lit(mart)))
    return reduce(DataFrame.union, parts).select(
        *GROUP[:-1], F.col("observed_at").cast("date").alias("metric_date"), "metric_value")


def mart_restatements(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Published mart groups whose observations hold other values in a later state.

    Both inputs are Silver observations. Values are compared as multisets: each value of a
    group is counted in both states, and the group is restated if any count differs.
    """
    both = _mart_values(earlier).withColumn("old", F.lit(1)).union(_mart_values(later).withColumn("old", F.lit(0)))
    values = both.groupBy(*GROUP, "metric_value").agg(
        F.sum("old").alias("old_times"), F.sum(1 - F.col("old")).alias("new_times"))

    def mean(times: str) -> Column:
        total = F.sum(F.when(F.col(times) > 0, F.col("metric_value") * F.col(times)))
        return total / F.nullif(F.sum(times), F.lit(0))

    groups = values.groupBy(*GROUP).agg(
        F.sum("old_times").alias("old_count"), F.sum("new_times").alias("new_count"), mean("old_times").alias("old_mean"),
        mean("new_times").alias("new_mean"), F.bool_or(F.col("old_times") != F.col("new_times")).alias("restated"))
    return groups.where("restated AND old_count > 0").drop("restated")


def quality_failure_trend(history: DataFrame) -> DataFrame:
    """Failures of each rule over the runs of the results history, numbered by time.

    Adds failures_change since the run before and first_failing_run, the first run in which the
    rule failed.
    """
    runs = history.groupBy("run_id").agg(F.min("tested_at").alias("started")).withColumn(
        "run_number", F.row_number().over(Window.orderBy("started", "run_id")))  # one row per run
    by_rule = Window.partitionBy("rule_id")
    return history.join(runs, "run_id").select(
        "rule_id", "layer", "table_name", "column_name", "rule", "run_number", "failures", "passed",
        (F.col("failures") - F.lag("failures").over(by_rule.orderBy("run_number"))).alias("failures_change"),
        F.min(F.when(~F.col("passed"), F.col("run_number"))).over(by_rule).alias("first_failing_run"))


def silver_observation_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Observations added, replaced and removed by each landing day of Raw."""
    return observation_changes(M.raw_records(spark, folder))


def silver_event_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the history of all Silver events as a table, and return its rows."""
    lake = Lakehouse(spark, fresh_workspace(spark, "event-history"))
    lake.publish_table(event_history(M.raw_records(spark, folder)), "silver", "silver_event_history")
    return lake.scan_table("silver", "silver_event_history")

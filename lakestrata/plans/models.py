"""Raw contract, staging, Silver and Gold models.

Every model is a function of the DataFrame it reads, so the same code serves a one-off query
over Raw (the whole chain becomes one Spark plan) and a refresh that publishes each layer and
rereads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakestrata.contract import ENVELOPE_COLUMNS, conform
from lakestrata.functions.keys import surrogate_key
from lakestrata.operators.dedup import dedup_latest
from lakestrata.operators.filters import drop_incomplete, select_series
from lakestrata.operators.rollup import daily_rollup
from lakestrata.sources.folder import read_table

WEATHER = "weather_sample"
EARTHQUAKE = "earthquake_sample"
MACRO = "macro_indicator_sample"

OBSERVATION_COLUMNS = ("source", "dataset", "observed_at", "ingestion_date", "metric_name", "metric_value",
                       "location_name", "loaded_at", "record_hash")


# Raw and staging -----------------------------------------------------------------------------

def raw_contract(raw: DataFrame) -> DataFrame:
    """Typed view of Raw with one row per record_hash, the latest version copied whole."""
    return dedup_latest(conform(raw))


def staged_events(contract: DataFrame) -> DataFrame:
    """The ten envelope columns of the contract, unchanged: the stable input of Silver."""
    return contract.select(*ENVELOPE_COLUMNS)


# Silver --------------------------------------------------------------------------------------

def silver_source_events(staged: DataFrame) -> DataFrame:
    """Latest version of each record with its payload.

    Deduplicates again so it is also right on undeduplicated input; on staged input the second
    window reuses the first one's partitioning and adds no shuffle.
    """
    return dedup_latest(staged.select(*ENVELOPE_COLUMNS))


def silver_metric_observations(events: DataFrame) -> DataFrame:
    """Complete latest versions without payload, keyed by observation_id.

    Dedup happens upstream, so a newest version with a NULL value removes its record even
    when an older version was complete. NaN values are kept.
    """
    complete = drop_incomplete(events, ("metric_name", "metric_value", "observed_at"))
    return complete.select(
        *OBSERVATION_COLUMNS,
        surrogate_key("source", "dataset", "metric_name", "observed_at", "location_name",
                      blank_nulls=("location_name",)).alias("observation_id"),
    )


def silver_dataset_freshness(events: DataFrame) -> DataFrame:
    """Per source and dataset: newest event and load, first and newest landing day, counts."""
    return events.groupBy("source", "dataset").agg(
        F.max("observed_at").alias("latest_observed_at"),
        F.max("loaded_at").alias("latest_loaded_at"),
        F.min("ingestion_date").alias("first_ingestion_date"),
        F.max("ingestion_date").alias("latest_ingestion_date"),
        F.count(F.lit(1)).alias("records_count"),
        F.count_distinct("record_hash").alias("unique_records_count"),
    )


# Daily intermediate models -------------------------------------------------------------------

def environment_city_daily(observations: DataFrame) -> DataFrame:
    """Daily temperature count, mean, min, max and latest load per source, dataset, location."""
    return daily_rollup(
        select_series(observations, WEATHER, "temperature_celsius"),
        keys=("source", "dataset", "location_name", "metric_date"), day="observed_at", day_name="metric_date",
        measures=(("observations_count", "count", "metric_value"),
                  ("avg_temperature_celsius", "mean", "metric_value"),
                  ("min_temperature_celsius", "min", "metric_value"),
                  ("max_temperature_celsius", "max", "metric_value"),
                  ("latest_loaded_at", "max", "loaded_at")),
    )


def earthquake_summary_daily(observations: DataFrame) -> DataFrame:
    """Daily earthquake count, mean and max magnitude and latest load per place."""
    return daily_rollup(
        select_series(observations, EARTHQUAKE, "magnitude"),
        keys=("source", "dataset", "location_name", "event_date"), day="observed_at", day_name="event_date",
        measures=(("events_count", "count", "metric_value"),
                  ("avg_magnitude", "mean", "metric_value"),
                  ("max_magnitude", "max", "metric_value"),
                  ("latest_loaded_at", "max", "loaded_at")),
    )


def macro_indicators_daily(observations: DataFrame) -> DataFrame:
    """Daily count, mean and latest load of every macro indicator per location."""
    return daily_rollup(
        select_series(observations, MACRO),
        keys=("source", "dataset", "location_name", "metric_date", "metric_name"), day="observed_at",
        day_name="metric_date",
        measures=(("observations_count", "count", "metric_value"),
                  ("avg_metric_value", "mean", "metric_value"),
                  ("latest_loaded_at", "max", "loaded_at")),
    )


# Gold marts ----------------------------------------------------------------------------------

def gold_environment_city_daily(daily: DataFrame) -> DataFrame:
    return daily.select("*", surrogate_key("source", "dataset", "location_name", "metric_date",
                                           blank_nulls=("location_name",)).alias("environment_city_daily_id"))


def gold_earthquake_summary_daily(daily: DataFrame) -> DataFrame:
    return daily.select("*", surrogate_key("source", "dataset", "location_name", "event_date",
                                           blank_nulls=("location_name",)).alias("earthquake_summary_daily_id"))


def gold_macro_indicators_daily(daily: DataFrame) -> DataFrame:
    """The key leaves out location_name, so two locations of one indicator-day share it."""
    return daily.select("*", surrogate_key("source", "dataset", "metric_name", "metric_date")
                        .alias("macro_indicators_daily_id"))


def gold_pipeline_health_daily(freshness: DataFrame) -> DataFrame:
    """Current health snapshot per source and dataset (not a history)."""
    return freshness.select(
        "source",
        "dataset",
        F.col("latest_ingestion_date").alias("health_date"),
        "first_ingestion_date",
        "latest_observed_at",
        "latest_loaded_at",
        "records_count",
        "unique_records_count",
        (F.col("records_count") - F.col("unique_records_count")).alias("duplicate_records_count"),
        surrogate_key("source", "dataset", "latest_ingestion_date").alias("pipeline_health_daily_id"),
    )


# Model sets ----------------------------------------------------------------------------------

SILVER_TABLES = ("silver_source_events", "silver_metric_observations", "silver_dataset_freshness")
GOLD_TABLES = ("gold_environment_city_daily", "gold_earthquake_summary_daily", "gold_macro_indicators_daily",
               "gold_pipeline_health_daily")


def silver_models(raw: DataFrame) -> dict[str, DataFrame]:
    """The three Silver tables computed from Raw."""
    events = silver_source_events(staged_events(raw_contract(raw)))
    return {
        "silver_source_events": events,
        "silver_metric_observations": silver_metric_observations(events),
        "silver_dataset_freshness": silver_dataset_freshness(events),
    }


def gold_models(observations: DataFrame, freshness: DataFrame) -> dict[str, DataFrame]:
    """The four Gold marts computed from Silver observations and freshness."""
    return {
        "gold_environment_city_daily": gold_environment_city_daily(environment_city_daily(observations)),
        "gold_earthquake_summary_daily": gold_earthquake_summary_daily(earthquake_summary_daily(observations)),
        "gold_macro_indicators_daily": gold_macro_indicators_daily(macro_indicators_daily(observations)),
        "gold_pipeline_health_daily": gold_pipeline_health_daily(freshness),
    }


def all_models(raw: DataFrame) -> dict[str, DataFrame]:
    """Every model that carries quality rules, by its table name, computed from Raw."""
    return models_of_latest(raw_contract(raw))


def models_of_latest(contract: DataFrame) -> dict[str, DataFrame]:
    """Every model by its table name, computed from the latest versions, one row per record."""
    events = staged_events(contract)
    observations, freshness = silver_metric_observations(events), silver_dataset_freshness(events)
    return {"generic_raw_contract": contract, "stg_raw_source_events": events, "silver_source_events": events,
            "silver_metric_observations": observations, "silver_dataset_freshness": freshness,
            **gold_models(observations, freshness)}


# Jobs over a folder of input tables -----------------------------------------------------------

def raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """The landed Raw records of `folder`, in the envelope."""
    return conform(read_table(spark, folder, "raw_records"))


def observations_from(spark: SparkSession, folder: str) -> DataFrame:
    return silver_metric_observations(silver_source_events(staged_events(raw_contract(raw_records(spark, folder)))))


def raw_contract_job(spark: SparkSession, folder: str) -> DataFrame:
    return raw_contract(raw_records(spark, folder))


def staged_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return staged_events(raw_contract(raw_records(spark, folder)))


def environment_city_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return environment_city_daily(observations_from(spark, folder))


def earthquake_summary_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return earthquake_summary_daily(observations_from(spark, folder))


def macro_indicators_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return macro_indicators_daily(observations_from(spark, folder))


def daily_temperature_slice_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows straight to the keyed daily temperature statistics per location; no writes."""
    return gold_environment_city_daily(environment_city_daily(observations_from(spark, folder)))

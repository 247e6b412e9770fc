"""Audits and profiles of Raw and of the published layers.

Each is one aggregation plan. Where a count of distinct things is needed, rows are first
grouped on the full identity (partial aggregation collapses repeats inside each map task), and
the second grouping runs on those small partial results, so a hot key never concentrates raw
rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakestrata.contract import ENVELOPE_COLUMNS
from lakestrata.functions.stats import micros_between, seconds_between, whole_seconds_between
from lakestrata.functions.text import name_normal_form
from lakestrata.operators.dedup import dedup_latest
from lakestrata.plans import models as M


def hash_collisions_across_datasets(raw: DataFrame) -> DataFrame:
    """Producer keys shared by more than one (source, dataset); dedup silently merges them."""
    pairs = (raw.where(F.col("record_hash").isNotNull())
             .groupBy("record_hash", "source", "dataset").agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("record_hash")
            .agg(F.count(F.lit(1)).alias("datasets_count"), F.sum("n").cast("bigint").alias("rows_count"))
            .where(F.col("datasets_count") > 1))


def record_version_history(raw: DataFrame) -> DataFrame:
    """Records with two or more versions (distinct whole rows): counts, load span, values."""
    versions = (raw.where(F.col("record_hash").isNotNull())
                .groupBy(*ENVELOPE_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("record_hash").agg(
        F.count(F.lit(1)).alias("versions_count"),
        F.sum("n").cast("bigint").alias("rows_count"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("latest_loaded_at"),
        F.count_distinct("metric_value").alias("values_count"),
        F.count_if(F.col("metric_value").isNull()).cast("bigint").alias("value_nulls"),
    ).where(F.col("versions_count") >= 2))


def exact_duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Raw partitions holding exact repeated rows, with row and distinct-row counts."""
    distinct_rows = raw.groupBy(*ENVELOPE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_partition = distinct_rows.groupBy("source", "dataset", "ingestion_date").agg(
        F.sum("n").cast("bigint").alias("rows_count"), F.count(F.lit(1)).alias("distinct_rows_count"))
    return (per_partition
            .withColumn("duplicate_rows_count", F.col("rows_count") - F.col("distinct_rows_count"))
            .where(F.col("duplicate_rows_count") > 0))


def observation_id_conflicts(observations: DataFrame) -> DataFrame:
    """Observation keys held by more than one Silver observation."""
    return (observations.groupBy("observation_id").agg(
        F.count(F.lit(1)).alias("rows_count"),
        F.count_distinct("record_hash").alias("hashes_count"),
        F.count_distinct("metric_value").alias("values_count"),
    ).where(F.col("rows_count") > 1))


MART_KEYS = (
    ("gold_environment_city_daily", "environment_city_daily_id", True),
    ("gold_earthquake_summary_daily", "earthquake_summary_daily_id", True),
    ("gold_macro_indicators_daily", "macro_indicators_daily_id", True),
    ("gold_pipeline_health_daily", "pipeline_health_daily_id", False),
)


def mart_key_conflicts(marts: dict[str, DataFrame]) -> DataFrame:
    """Surrogate keys shared by several rows of one mart, with the distinct locations behind them."""
    keyed = None
    for table, key, has_location in MART_KEYS:
        location = F.struct(F.col("location_name")) if has_location else F.lit(None).cast("struct<location_name:string>")
        part = marts[table].select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
                                   location.alias("location"))
        keyed = part if keyed is None else keyed.unionByName(part)
    return (keyed.groupBy("table_name", "key_value").agg(
        F.count(F.lit(1)).alias("rows_count"), F.count_distinct("location").alias("locations_count"))
        .where(F.col("rows_count") > 1))


LATE_AFTER_MICROS = 24 * 3600 * 1_000_000


def late_arrivals_by_day(latest: DataFrame) -> DataFrame:
    """Per source, dataset and event day: records, records loaded over a day late, max delay."""
    timed = latest.where(F.col("observed_at").isNotNull() & F.col("loaded_at").isNotNull())
    return timed.groupBy("source", "dataset", F.col("observed_at").cast("date").alias("event_date")).agg(
        F.count(F.lit(1)).alias("records_count"),
        F.count_if(micros_between("observed_at", "loaded_at") > LATE_AFTER_MICROS).cast("bigint").alias("late_count"),
        F.max(whole_seconds_between("observed_at", "loaded_at")).alias("max_delay_seconds"),
    )


def location_name_variants(raw: DataFrame) -> DataFrame:
    """Location names written several ways that normalise to one name."""
    spellings = (raw.where(F.col("location_name").isNotNull())
                 .groupBy("location_name").agg(F.count(F.lit(1)).alias("n")))
    normal = spellings.withColumn("normalized_name", name_normal_form("location_name"))
    return (normal.where(F.col("normalized_name") != F.lit(""))
            .groupBy("normalized_name")
            .agg(F.count(F.lit(1)).alias("variants_count"), F.sum("n").cast("bigint").alias("rows_count"))
            .where(F.col("variants_count") > 1))


def _null_safe_outer(left: DataFrame, right: DataFrame, keys: tuple[str, ...], how: str) -> DataFrame:
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    joined = left.alias("l").join(right.alias("r"), cond, how)
    return joined.select(*[F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in keys],
                         *[F.col(f"l.{c}") for c in left.columns if c not in keys],
                         *[F.col(f"r.{c}") for c in right.columns if c not in keys])


def reconcile_marts_to_observations(observations: DataFrame) -> DataFrame:
    """Each daily mart's summed counts against the Silver observations its filter covers."""
    marts = (
        ("environment_city_daily", M.environment_city_daily, "observations_count", M.WEATHER, "temperature_celsius"),
        ("earthquake_summary_daily", M.earthquake_summary_daily, "events_count", M.EARTHQUAKE, "magnitude"),
        ("macro_indicators_daily", M.macro_indicators_daily, "observations_count", M.MACRO, None),
    )
    out = None
    for name, build, count_col, dataset, metric in marts:
        mart = build(observations).groupBy("source", "dataset").agg(F.sum(count_col).cast("bigint").alias("mart_count"))
        cond = F.col("dataset") == F.lit(dataset)
        if metric is not None:
            cond = cond & (F.col("metric_name") == F.lit(metric))
        obs = observations.where(cond).groupBy("source", "dataset").agg(F.count(F.lit(1)).alias("observations_count"))
        joined = _null_safe_outer(mart, obs, ("source", "dataset"), "full")
        part = joined.select(
            F.lit(name).alias("mart_name"), "source", "dataset",
            F.coalesce("mart_count", F.lit(0).cast("bigint")).alias("mart_count"),
            F.coalesce("observations_count", F.lit(0).cast("bigint")).alias("observations_count"),
        ).withColumn("matches", F.col("mart_count") == F.col("observations_count"))
        out = part if out is None else out.unionByName(part)
    return out


def reconcile_silver_to_raw(raw: DataFrame, events: DataFrame) -> DataFrame:
    """Raw rows and distinct records per source and dataset against surviving Silver rows."""
    raw_side = raw.groupBy("source", "dataset").agg(F.count(F.lit(1)).alias("raw_rows"),
                                                    F.count_distinct("record_hash").alias("raw_hashes"))
    silver_side = events.groupBy("source", "dataset").agg(F.count(F.lit(1)).alias("silver_rows"))
    joined = _null_safe_outer(raw_side, silver_side, ("source", "dataset"), "left")
    return joined.select("source", "dataset", "raw_rows", "raw_hashes",
                         F.coalesce("silver_rows", F.lit(0).cast("bigint")).alias("silver_rows"))


def raw_partition_inventory(raw: DataFrame) -> DataFrame:
    """Row counts, distinct records and time ranges per Raw partition."""
    return raw.groupBy("source", "dataset", "ingestion_date").agg(
        F.count(F.lit(1)).alias("rows_count"),
        F.count_distinct("record_hash").alias("distinct_hashes_count"),
        F.min("observed_at").alias("min_observed_at"),
        F.max("observed_at").alias("max_observed_at"),
        F.max("loaded_at").alias("max_loaded_at"),
    )


def dataset_daily_volume(latest: DataFrame) -> DataFrame:
    """Latest-version records and distinct locations per source, dataset and event day."""
    return latest.groupBy("source", "dataset", F.col("observed_at").cast("date").alias("event_date")).agg(
        F.count(F.lit(1)).alias("records_count"), F.count_distinct("location_name").alias("locations_count"))


APPROX_RELATIVE_ERROR = 0.01


def approx_unique_records(raw: DataFrame, relative_error: float = APPROX_RELATIVE_ERROR) -> DataFrame:
    """Exact rows and HyperLogLog++ estimate of distinct records per source and dataset.

    The sketch is merged from per-task partial sketches, so the cost is one small fixed-size
    state per group and task regardless of volume.
    """
    return raw.groupBy("source", "dataset").agg(
        F.count(F.lit(1)).alias("rows_count"),
        F.approx_count_distinct("record_hash", relative_error).cast("double").alias("approx_unique_records"))


PROFILED_COLUMNS = ("loaded_at", "record_hash", "raw_payload", "observed_at", "metric_name", "metric_value",
                    "location_name")


def null_profile_by_dataset(raw: DataFrame, columns: tuple[str, ...] = PROFILED_COLUMNS) -> DataFrame:
    """NULL, NaN and empty-text counts per source, dataset and column, in one scan."""
    types = {f.name: f.dataType.typeName() for f in raw.schema.fields}
    zero = F.lit(0).cast("bigint")
    aggs = [F.count(F.lit(1)).alias("rows_count")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).cast("bigint").alias(f"null{i}"))
        aggs.append((F.count_if(F.isnan(c)).cast("bigint") if types[c] in ("double", "float") else zero).alias(f"nan{i}"))
        aggs.append((F.count_if(F.col(c) == F.lit("")).cast("bigint") if types[c] == "string" else zero).alias(f"empty{i}"))
    grouped = raw.groupBy("source", "dataset").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"null{i}").alias("null_count"),
                                 F.col(f"nan{i}").alias("nan_count"), F.col(f"empty{i}").alias("empty_count"))
                        for i, c in enumerate(columns)])
    return grouped.select("source", "dataset", "rows_count", F.explode(entries).alias("e")).select(
        "source", "dataset", "e.column_name", "rows_count", "e.null_count", "e.nan_count", "e.empty_count")


def affected_mart_days(raw: DataFrame, landing_day: dt.date | str) -> DataFrame:
    """Metric-day groups a landing day touches: its own rows, and the groups of the versions it
    may supersede (the latest earlier version of every record it carries)."""
    day = F.lit(landing_day).cast("date")
    batch = raw.where(F.col("ingestion_date") == day)
    older = raw.where(F.col("ingestion_date") < day)
    batch_keys = batch.select("record_hash").distinct()
    touched = older.join(batch_keys, older["record_hash"].eqNullSafe(batch_keys["record_hash"]), "left_semi")
    superseded = dedup_latest(touched)
    group = ("source", "dataset", "location_name", "metric_name")
    both = batch.select(*group, "observed_at").unionByName(superseded.select(*group, "observed_at"))
    return (both.where(F.col("observed_at").isNotNull())
            .select(*group, F.col("observed_at").cast("date").alias("metric_date")).distinct())


# Jobs over a folder of input tables -----------------------------------------------------------

def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return M.raw_contract(M.raw_records(spark, folder))


def hash_collisions_across_datasets_job(spark, folder):
    return hash_collisions_across_datasets(M.raw_records(spark, folder))


def record_version_history_job(spark, folder):
    return record_version_history(M.raw_records(spark, folder))


def exact_duplicate_deliveries_job(spark, folder):
    return exact_duplicate_deliveries(M.raw_records(spark, folder))


def observation_id_conflicts_job(spark, folder):
    return observation_id_conflicts(M.observations_from(spark, folder))


def mart_key_conflicts_job(spark, folder):
    silver = M.silver_models(M.raw_records(spark, folder))
    return mart_key_conflicts(M.gold_models(silver["silver_metric_observations"], silver["silver_dataset_freshness"]))


def late_arrivals_by_day_job(spark, folder):
    return late_arrivals_by_day(_latest(spark, folder))


def location_name_variants_job(spark, folder):
    return location_name_variants(M.raw_records(spark, folder))


def reconcile_marts_to_observations_job(spark, folder):
    return reconcile_marts_to_observations(M.observations_from(spark, folder))


def reconcile_silver_to_raw_job(spark, folder):
    raw = M.raw_records(spark, folder)
    return reconcile_silver_to_raw(raw, M.silver_models(raw)["silver_source_events"])


def raw_partition_inventory_job(spark, folder):
    return raw_partition_inventory(M.raw_records(spark, folder))


def dataset_daily_volume_job(spark, folder):
    return dataset_daily_volume(_latest(spark, folder))


def approx_unique_records_job(spark, folder):
    return approx_unique_records(M.raw_records(spark, folder))


def null_profile_by_dataset_job(spark, folder):
    return null_profile_by_dataset(M.raw_records(spark, folder))


AFFECTED_LANDING_DAY = "2025-09-15"


def affected_mart_days_job(spark, folder):
    return affected_mart_days(M.raw_records(spark, folder), AFFECTED_LANDING_DAY)


def landing_day_novelty(raw: DataFrame) -> DataFrame:
    """Per Raw partition: rows, distinct records, and how many of those records land for the
    first time that day versus records first landed on an earlier day (new versions, repeats)."""
    per_day = (raw.groupBy("source", "dataset", "ingestion_date", "record_hash")
               .agg(F.count(F.lit(1)).alias("n")))
    first_seen = F.min("ingestion_date").over(Window.partitionBy("record_hash"))
    flagged = per_day.withColumn("first_day", first_seen)
    hashed = F.col("record_hash").isNotNull()
    return flagged.groupBy("source", "dataset", "ingestion_date").agg(
        F.sum("n").cast("bigint").alias("rows_count"),
        F.count("record_hash").alias("records_count"),
        F.count_if(hashed & (F.col("ingestion_date") == F.col("first_day"))).cast("bigint").alias("new_records_count"),
        F.count_if(hashed & (F.col("ingestion_date") > F.col("first_day"))).cast("bigint").alias("returning_records_count"),
    )


DELAY_PERCENTILES = (0.5, 0.95, 0.99)
PERCENTILE_ACCURACY = 10_000


def load_delay_percentiles(latest: DataFrame) -> DataFrame:
    """Load delay (seconds from event to load) of latest versions per source and dataset:
    approximate median, 95th and 99th percentiles from a mergeable quantile sketch (rank
    error about 1/accuracy), with the exact count and maximum."""
    timed = latest.where(F.col("observed_at").isNotNull() & F.col("loaded_at").isNotNull())
    delay = seconds_between("observed_at", "loaded_at")
    quantiles = F.percentile_approx(delay, list(DELAY_PERCENTILES), PERCENTILE_ACCURACY)
    return timed.groupBy("source", "dataset").agg(
        F.count(F.lit(1)).alias("records_count"), quantiles.alias("q"), F.max(delay).alias("max_delay_seconds")
    ).select("source", "dataset", "records_count",
             F.col("q")[0].alias("p50_delay_seconds"), F.col("q")[1].alias("p95_delay_seconds"),
             F.col("q")[2].alias("p99_delay_seconds"), "max_delay_seconds")


def landing_day_novelty_job(spark, folder):
    return landing_day_novelty(M.raw_records(spark, folder))


def load_delay_percentiles_job(spark, folder):
    return load_delay_percentiles(_latest(spark, folder))

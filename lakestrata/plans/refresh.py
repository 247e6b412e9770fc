"""Gated layer refresh: publish Silver, test it, publish Gold only if Silver passed, test Gold.

Each publish is a full refresh of the table, so a run stopped part-way is repaired by running
again from the start. Tests run on the tables as written (reread from the catalog), and a
failing Silver leaves the bad Silver visible and the previous Gold untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lakestrata.plans.incremental import freshness_from_partials, freshness_partials
from lakestrata.plans.models import GOLD_TABLES, SILVER_TABLES, gold_models, raw_records, silver_metric_observations, silver_models
from lakestrata.plans.quality import evaluate_rules, quality_rules, test_from_raw
from lakestrata.session import fresh_workspace
from lakestrata.sources.tables import Lakehouse

REFRESH_RESULT_COLUMNS = ("layer", "table_name", "column_name", "rule", "failures", "passed")

_RESULT_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def _layer_rules(rules: DataFrame, layer: str) -> DataFrame:
    return rules.where(F.col("layer") == F.lit(layer))


def publish_silver(lake: Lakehouse, raw: DataFrame, latest: bool = False) -> None:
    """Write the three Silver tables from Raw.

    Observations and freshness are built from the published events table, so the latest
    version rule (the one shuffle of every payload) runs once per refresh. Say `latest` if `raw`
    holds only the latest version of each record already: nothing is then shuffled to find it.
    """
    lake.publish_table(raw if latest else silver_models(raw)["silver_source_events"], "silver", "silver_source_events")
    rebuilt = silver_models_from_events(lake.scan_table("silver", "silver_source_events"))
    lake.publish_table(rebuilt["silver_metric_observations"], "silver", "silver_metric_observations")
    lake.publish_table(rebuilt["silver_dataset_freshness"], "silver", "silver_dataset_freshness")


def silver_models_from_events(events: DataFrame) -> dict[str, DataFrame]:
    """The Silver tables from the published events. These hold each record once, so freshness counts
    its hashes by landing day, and no hash is shuffled to find the distinct ones."""
    return {
        "silver_source_events": events,
        "silver_metric_observations": silver_metric_observations(events),
        "silver_dataset_freshness": freshness_from_partials(freshness_partials(events)),
    }


def publish_gold(lake: Lakehouse) -> None:
    """Write the four Gold marts from the published Silver tables."""
    marts = gold_models(lake.scan_table("silver", "silver_metric_observations"),
                        lake.scan_table("silver", "silver_dataset_freshness"))
    for name in GOLD_TABLES:
        lake.publish_table(marts[name], "gold", name)


def test_layer(lake: Lakehouse, rules: DataFrame, layer: str) -> list:
    """Evaluate a layer's rules on its published tables; returns the (small) result rows."""
    tables = SILVER_TABLES if layer == "silver" else GOLD_TABLES
    models = {name: lake.scan_table(layer, name) for name in tables}
    return evaluate_rules(_layer_rules(rules, layer), models).orderBy("rule_id").collect()


def test_published(lake: Lakehouse, rules: DataFrame) -> DataFrame:
    """Evaluate the Silver and Gold rules on the published tables as they stand.

    Nothing is rebuilt and no table changes; a table that a rule names but that has not been
    published raises MissingTable.
    """
    own = rules.where(F.col("layer").isin("silver", "gold"))
    names = {tuple(r) for r in own.select("layer", "table_name").distinct().collect()}
    return evaluate_rules(own, {name: lake.scan_table(layer, name) for layer, name in names})


def _results_frame(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame([tuple(r) for r in rows], _RESULT_SCHEMA)


def refresh(lake: Lakehouse, raw: DataFrame | None, rules: DataFrame, layers: tuple[str, ...] = ("silver", "gold"),
            new_run: bool = True, latest: bool = False) -> DataFrame:
    """Run the gated refresh over the requested layers and return every rule result of the run.

    With both layers, Gold is built and tested only when every Silver rule passed. A Gold-only
    refresh reads the published Silver tables and runs whether or not Silver passed. Each run
    appends its rule results and, after a Silver build, the freshness rows to history tables
    under the run id; `new_run=False` continues the current run (one id for both layers).
    `latest` is as in `publish_silver`.
    """
    if new_run:
        lake.new_run()
    rows: list = []
    if "silver" in layers:
        publish_silver(lake, raw, latest)
        append_freshness_history(lake)
        silver_rows = test_layer(lake, rules, "silver")
        rows.extend(silver_rows)
        if "gold" in layers and not all(r["passed"] for r in silver_rows):
            return _record(lake, rows)
    if "gold" in layers:
        publish_gold(lake)
        rows.extend(test_layer(lake, rules, "gold"))
    return _record(lake, rows)


def _record(lake: Lakehouse, rows: list) -> DataFrame:
    results = _results_frame(lake.spark, rows)
    append_quality_history(lake, results)
    return results


# Histories -----------------------------------------------------------------------------------

def append_quality_history(lake: Lakehouse, results: DataFrame) -> None:
    """Append one run's rule results with its run id; older runs are never rewritten."""
    lake.append(results.select(F.lit(lake.run_id).alias("run_id"), F.localtimestamp().alias("tested_at"),
                               *results.columns), "quality_results_history")


def append_freshness_history(lake: Lakehouse) -> None:
    """Append the published freshness rows with the run id."""
    fresh = lake.scan_table("silver", "silver_dataset_freshness")
    lake.append(fresh.select(F.lit(lake.run_id).alias("run_id"), F.localtimestamp().alias("captured_at"), "*"),
                "freshness_history")


def table_inventory(lake: Lakehouse, layers: tuple[str, ...] = ("silver", "gold")) -> DataFrame:
    """Every published table of the layers with its columns, types and row count."""
    spark = lake.spark
    entries = []
    counts = spark.createDataFrame([], "table_name string, row_count long")
    for layer in layers:
        for name in lake.table_names(layer):
            rows = lake.scan_table(layer, name)
            entries += [(layer, name, i, field.name, field.dataType.simpleString())
                        for i, field in enumerate(rows.schema.fields, start=1)]
            counts = counts.unionByName(rows.agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name)))
    columns = spark.createDataFrame(entries, "layer string, table_name string, ordinal int, column_name string, data_type string")
    return columns.join(F.broadcast(counts), "table_name", "left").select(  # one row per table
        "layer", "table_name", "ordinal", "column_name", "data_type", "row_count")


def published_summary(lake: Lakehouse, rules: DataFrame) -> DataFrame:
    """Of every published Silver and Gold table: its rows, the rows or records these cover, and its failed rules."""
    tables = {(layer, name): lake.scan_table(layer, name) for layer in ("silver", "gold") for name in lake.table_names(layer)}
    counts = []
    for (_, name), rows in tables.items():
        covered = [c for c in ("observations_count", "events_count", "records_count") if c in rows.columns]
        total = F.coalesce(F.sum(covered[0]), F.lit(0)) if covered else F.count(F.lit(1))
        counts.append(rows.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), total.alias("covered_count")))
    failed = test_published(lake, rules).groupBy("table_name").agg(F.count_if(F.col("failures") > 0).alias("failed_rules"))
    return reduce(DataFrame.union, counts).join(failed, "table_name", "left").fillna(0, "failed_rules")


# Jobs over a folder of input tables -----------------------------------------------------------

def _lake(spark: SparkSession, label: str) -> Lakehouse:
    return Lakehouse(spark, fresh_workspace(spark, label))


def full_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gated refresh of Silver then Gold from Raw; returns the run's rule results."""
    lake = _lake(spark, "refresh")
    results = refresh(lake, raw_records(spark, folder), quality_rules(spark, folder))
    return results.select(*REFRESH_RESULT_COLUMNS)


def refresh_silver_layer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and test only the Silver layer."""
    lake = _lake(spark, "silver")
    results = refresh(lake, raw_records(spark, folder), quality_rules(spark, folder), layers=("silver",))
    return results.select(*REFRESH_RESULT_COLUMNS)


def refresh_gold_layer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish Silver from Raw, then rebuild and test only Gold from the published Silver."""
    lake = _lake(spark, "gold")
    publish_silver(lake, raw_records(spark, folder))
    results = refresh(lake, None, quality_rules(spark, folder), layers=("gold",))
    return results.select(*REFRESH_RESULT_COLUMNS)


def _refresh_both_layers(lake: Lakehouse, spark: SparkSession, folder: str) -> None:
    """One run of refresh_silver_layer followed by refresh_gold_layer, under one run id."""
    rules = quality_rules(spark, folder)
    refresh(lake, raw_records(spark, folder), rules, layers=("silver",))
    refresh(lake, None, rules, layers=("gold",), new_run=False)


def table_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh Silver and Gold, then list every published column with its table's row count."""
    lake = _lake(spark, "inventory")
    _refresh_both_layers(lake, spark, folder)
    return table_inventory(lake)


def publish_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the two layer refreshes twice; the publish log then holds one row per table and run."""
    lake = _lake(spark, "history")
    for _ in range(2):
        _refresh_both_layers(lake, spark, folder)
    return lake.publish_history()


def quality_results_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run every declared rule twice over Raw, appending each run's results to the history."""
    lake = _lake(spark, "quality")
    rules = quality_rules(spark, folder)
    for _ in range(2):
        lake.new_run()
        results = test_from_raw(raw_records(spark, folder), rules)
        append_quality_history(lake, results)
    return lake.scan_history("quality_results_history")


def freshness_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh Silver twice; each refresh appends the freshness rows with its run id."""
    lake = _lake(spark, "freshness")
    rules = quality_rules(spark, folder)
    for _ in range(2):
        refresh(lake, raw_records(spark, folder), rules, layers=("silver",))
    return lake.scan_history("freshness_history")


def _published_table_job(spark: SparkSession, folder: str, layer: str, table: str) -> DataFrame:
    """Compute one published table from Raw in a single plan, write it, and read it back."""
    from lakestrata.plans.models import all_models

    lake = _lake(spark, table.split("_")[0])
    lake.publish_table(all_models(raw_records(spark, folder))[table], layer, table)
    return lake.scan_table(layer, table)


def silver_source_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the Silver events table and test it; returns the published rows."""
    lake = _lake(spark, "silver")
    rules = quality_rules(spark, folder)
    raw = raw_records(spark, folder)
    events = silver_models(raw)["silver_source_events"]
    lake.publish_table(events, "silver", "silver_source_events")
    published = lake.scan_table("silver", "silver_source_events")
    table_rules = rules.where(F.col("table_name") == "silver_source_events")
    append_quality_history(lake, evaluate_rules(table_rules, {"silver_source_events": published}))
    return published


def silver_metric_observations_job(spark: SparkSession, folder: str) -> DataFrame:
    return _published_table_job(spark, folder, "silver", "silver_metric_observations")


def silver_dataset_freshness_job(spark: SparkSession, folder: str) -> DataFrame:
    return _published_table_job(spark, folder, "silver", "silver_dataset_freshness")


def gold_environment_city_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return _published_table_job(spark, folder, "gold", "gold_environment_city_daily")


def gold_earthquake_summary_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return _published_table_job(spark, folder, "gold", "gold_earthquake_summary_daily")


def gold_macro_indicators_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return _published_table_job(spark, folder, "gold", "gold_macro_indicators_daily")


def gold_dataset_health_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return _published_table_job(spark, folder, "gold", "gold_pipeline_health_daily")

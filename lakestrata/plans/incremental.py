"""Incremental maintenance of Silver and Gold: merge a Raw batch, ending equal to a full rebuild,
without rereading older Raw or all of Silver.

The figures of the marts are kept as partials: counts, sums and extremes of each mart group by
landing day. A merge writes anew only the landing days whose records change, and their partials
with them. So an old version leaves the sums and extremes without any of the other days being
read. The mart groups it left or entered are then put together from their partials.

A merge first stores its changes. If it stops part-way, the next one begins by finishing it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from lakestrata.contract import ENVELOPE, conform
from lakestrata.functions.keys import with_short_keys
from lakestrata.operators.dedup import LATEST_VERSION_ORDER, dedup_latest
from lakestrata.operators.filters import select_series, with_day
from lakestrata.plans import models as M
from lakestrata.session import new_run_id
from lakestrata.sources.raw import reject_bad_partitions, replace_raw_day, scan_raw
from lakestrata.sources.tables import Lakehouse

EVENTS = "silver_source_events"
OBSERVATIONS = "silver_metric_observations"
FRESHNESS = "silver_dataset_freshness"
HEALTH = "gold_pipeline_health_daily"
LANDED = "ingestion_date"
# Partials are no layer of their own for readers: they hold what the next merge needs.
PARTIALS, OF_DATASETS, OF_MARTS = "partials", "dataset_days", "mart_groups"
# The landing days that a merge changes, as stored before it: all their rows, and the versions that leave them.
CHANGED_DAYS = "changed_days"
KEPT, ADDED, REMOVED = "kept", "added", "removed"

# Each daily mart: its key columns from the daily figures, its day column, and its series.
MARTS = {
    "gold_environment_city_daily": (M.gold_environment_city_daily, "metric_date", M.WEATHER, "temperature_celsius"),
    "gold_earthquake_summary_daily": (M.gold_earthquake_summary_daily, "event_date", M.EARTHQUAKE, "magnitude"),
    "gold_macro_indicators_daily": (M.gold_macro_indicators_daily, "metric_date", M.MACRO, None),
}
GROUP = ("source", "dataset", "location_name", "metric_name", "metric_date")


# Silver is stored by landing day, the far smaller marts by month.
def landing_day() -> Column:
    return F.col(LANDED).cast("string")


def month_of(day: str) -> Column:
    return F.date_format(day, "yyyyMM")


def _same(left: DataFrame, right: DataFrame, keys: Iterable[str]) -> list:
    return [left[k].eqNullSafe(right[k]) for k in keys]


def rows_of_records(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose record_hash is among `keys` (that column only, each once), NULL included.

    Rows without a hash are picked by a filter, so that they never meet in one join task.
    """
    found = rows.where("record_hash IS NOT NULL").join(keys.where("record_hash IS NOT NULL"), "record_hash", "left_semi")
    if not keys.where("record_hash IS NULL").isEmpty():
        found = found.unionByName(rows.where("record_hash IS NULL"))
    return found.select(*rows.columns)


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per record_hash, the latest version, as `dedup_latest` finds it."""
    return with_short_keys(rows, "record_hash", lambda short: dedup_latest(short, ("digits", "text")))


def _days(df: DataFrame) -> list[str]:
    """The landing days of some rows; bounded by the calendar, so collected."""
    return [str(r[0]) for r in df.select(LANDED).distinct().collect()]


# Partials --------------------------------------------------------------------------------------

def freshness_partials(events: DataFrame) -> DataFrame:
    """Per source, dataset and landing day: newest times, row and hashed-row counts.

    Because Silver holds one row per record_hash, distinct non-NULL hashes of a dataset are the
    sum of its days' non-NULL hash rows, so freshness is an aggregate of these partials.
    """
    return events.groupBy("source", "dataset", LANDED).agg(
        F.max("observed_at").alias("latest_observed_at"),
        F.max("loaded_at").alias("latest_loaded_at"),
        F.count(F.lit(1)).alias("records_count"),
        F.count("record_hash").alias("hashed_count"),
    )


def freshness_from_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("source", "dataset").agg(
        F.max("latest_observed_at").alias("latest_observed_at"),
        F.max("latest_loaded_at").alias("latest_loaded_at"),
        F.min(LANDED).alias("first_ingestion_date"),
        F.max(LANDED).alias("latest_ingestion_date"),
        F.sum("records_count").cast("bigint").alias("records_count"),
        F.sum("hashed_count").cast("bigint").alias("unique_records_count"),
    )


def mart_partials(observations: DataFrame) -> DataFrame:
    """Count, sum and extremes of every mart group, by landing day."""
    series = [select_series(observations, dataset, metric) for _, _, dataset, metric in MARTS.values()]
    return with_day(reduce(DataFrame.union, series)).groupBy(*GROUP, LANDED).agg(
        F.count(F.lit(1)).alias("values_count"), F.sum("metric_value").alias("values_sum"),
        F.min("metric_value").alias("least_value"), F.max("metric_value").alias("greatest_value"),
        F.max("loaded_at").alias("latest_loaded_at"))


def mart_from_partials(partials: DataFrame, table: str) -> DataFrame:
    """The rows of a daily mart, put together from the partials of their groups."""
    with_key, day, dataset, metric = MARTS[table]
    count = F.sum("values_count")
    groups = select_series(partials, dataset, metric).groupBy(*GROUP).agg(
        count.alias("count"), (F.sum("values_sum") / count).alias("mean"), F.min("least_value").alias("least"),
        F.max("greatest_value").alias("greatest"), F.max("latest_loaded_at").alias("latest_loaded_at"))
    figures = {
        "gold_environment_city_daily": {"observations_count": "count", "avg_temperature_celsius": "mean",
                                        "min_temperature_celsius": "least", "max_temperature_celsius": "greatest"},
        "gold_earthquake_summary_daily": {"events_count": "count", "avg_magnitude": "mean", "max_magnitude": "greatest"},
        "gold_macro_indicators_daily": {"metric_name": "metric_name", "observations_count": "count", "avg_metric_value": "mean"},
    }[table]
    return with_key(groups.select("source", "dataset", "location_name", F.col("metric_date").alias(day),
                                  *[F.col(given).alias(name) for name, given in figures.items()], "latest_loaded_at"))


# Full builds -----------------------------------------------------------------------------------

def build_incremental_silver(lake: Lakehouse, raw: DataFrame) -> None:
    """Full build of the Silver tables and partials from Raw, stored by landing day."""
    lake.publish_table(latest_versions(conform(raw)), "silver", EVENTS, landing_day())
    events = lake.scan_table("silver", EVENTS)
    lake.publish_table(M.silver_metric_observations(events), "silver", OBSERVATIONS, landing_day(), together=True)
    lake.publish_table(freshness_partials(events), PARTIALS, OF_DATASETS)
    lake.publish_table(freshness_from_partials(lake.scan_table(PARTIALS, OF_DATASETS)), "silver", FRESHNESS)


def build_incremental_gold(lake: Lakehouse) -> None:
    """Full build of the partials and marts from published Silver; the daily marts are stored by month."""
    lake.publish_table(mart_partials(lake.scan_table("silver", OBSERVATIONS)), PARTIALS, OF_MARTS)
    for table, (_, day, *_) in MARTS.items():
        lake.publish_table(mart_from_partials(lake.scan_table(PARTIALS, OF_MARTS), table), "gold", table, month_of(day))
    lake.publish_table(M.gold_pipeline_health_daily(lake.scan_table("silver", FRESHNESS)), "gold", HEALTH)


# Merging ---------------------------------------------------------------------------------------

def merge_batch(lake: Lakehouse, batch: DataFrame) -> bool:
    """Upsert a Raw batch into Silver, and restate the Gold groups it touches if Gold is published.

    Returns False if nothing changed, as when a batch is merged again.
    """
    typed = conform(batch)
    reject_bad_partitions(typed)
    finish_merge(lake)
    incoming = lake.store("incoming", latest_versions(typed))
    old, new = (F.struct(*[F.col(f"{version}.{c}") for c in LATEST_VERSION_ORDER]) for version in ("old", "new"))
    return _restate(lake, incoming.select("record_hash", F.struct(*ENVELOPE.names).alias("new")), new > old)


def _restate(lake: Lakehouse, renewed: DataFrame, differs: Column) -> bool:
    """Replace the stored Silver rows of some records by their new versions, where `differs` says so.

    `renewed` is read from stored rows and has each record_hash once, with its version `new`, NULL if
    it is withdrawn. Most records of a batch are new to Silver. A scan of only the hashes and landing
    days of Silver finds the others. These are few, so Spark sends their fingerprints to every task,
    and the payloads are shuffled only once, to store the changed landing days. Where they are many,
    Spark joins by a shuffle. Hashes that share a fingerprint are told apart when versions are paired.
    """
    mark = F.xxhash64("record_hash").alias("mark")
    held = lake.store("held", lake.scan_table("silver", EVENTS).select(mark, LANDED).join(renewed.select(mark), "mark", "left_semi"))
    version = F.struct(*ENVELOPE.names)
    stored = lake.scan_table("silver", EVENTS, _days(held)).withColumn("mark", mark).join(held, "mark", "left_semi").select(
        F.col("record_hash").alias("old_hash"), version.alias("old"))
    given = renewed.withColumn("mark", mark)
    again = given.join(held, "mark", "left_semi")
    changed = F.when(F.col("old").isNull(), F.col("new").isNotNull()).otherwise(differs)
    replaced = lake.store("replaced", again.join(stored, again.record_hash.eqNullSafe(stored.old_hash), "left").where(changed).select("old", "new"))
    removed = replaced.where("old IS NOT NULL").select("old.*")
    added = given.join(held, "mark", "left_anti").select("new").unionByName(replaced.select("new")).where("new IS NOT NULL").select("new.*")
    days = _days(removed.select(LANDED).union(added.select(LANDED)))
    if not days:
        return False
    rows, gone = lake.scan_table("silver", EVENTS, days), removed.select("record_hash")
    parts = {KEPT: rows.join(gone, _same(rows, gone, ["record_hash"]), "left_anti"), ADDED: added, REMOVED: removed}
    merged = reduce(DataFrame.unionByName, [part.withColumn("change", F.lit(change)) for change, part in parts.items()])
    lake.store(CHANGED_DAYS, merged.withColumn("merge_id", F.lit(new_run_id())), landing_day())
    return finish_merge(lake)


def finish_merge(lake: Lakehouse) -> bool:
    """Apply the stored changes to all tables; False if there are none.

    Every step gives the same result when it is repeated, so a merge that has stopped anywhere
    can be finished by any later process.
    """
    merged = lake.stored(CHANGED_DAYS)
    first = merged and merged.select("merge_id").first()
    if not first:
        return False
    touched = merged.where(F.col("change") != KEPT)
    days = _days(touched)

    def staged(step: str, build) -> DataFrame:
        name = f"{first.merge_id}/{step}"
        return lake.stored(name) or lake.store(name, build())

    lake.replace_periods(merged.where(F.col("change") != REMOVED), "silver", EVENTS, landing_day(), days, together=True)
    events = lake.scan_table("silver", EVENTS, days)
    observations = M.silver_metric_observations(events)
    lake.replace_periods(observations, "silver", OBSERVATIONS, landing_day(), days, together=True)
    _replace_partials(lake, OF_DATASETS, freshness_partials(events), days)
    pairs = touched.select("source", "dataset").distinct()
    partials = lake.scan_table(PARTIALS, OF_DATASETS)
    restated = freshness_from_partials(partials.join(F.broadcast(pairs), ["source", "dataset"], "left_semi"))  # few datasets
    _replace_pairs(lake, "silver", FRESHNESS, restated, pairs)
    if lake.has_table("gold", HEALTH):
        _replace_partials(lake, OF_MARTS, mart_partials(observations), days)
        for table in MARTS:
            _replace_groups(lake, table, touched, staged)
        _replace_pairs(lake, "gold", HEALTH, M.gold_pipeline_health_daily(restated), pairs)
    lake.store(CHANGED_DAYS, merged.limit(0))
    lake.forget(first.merge_id)
    return True


def _replace_partials(lake: Lakehouse, table: str, renewed: DataFrame, days: Collection[str]) -> None:
    """Replace the partials of some landing days; all of them together are far smaller than Silver."""
    stored = lake.scan_table(PARTIALS, table)
    others = stored.where(~landing_day().isin(list(days)))
    lake.publish_table(others.unionByName(renewed), PARTIALS, table)


def _replace_pairs(lake: Lakehouse, layer: str, table: str, restated: DataFrame, pairs: DataFrame) -> None:
    """Replace the rows of some datasets in a table with one row per dataset."""
    others = lake.scan_table(layer, table).join(F.broadcast(pairs), ["source", "dataset"], "left_anti")
    lake.publish_table(others.select(*restated.columns).unionByName(restated), layer, table)


def _replace_groups(lake: Lakehouse, table: str, touched: DataFrame, staged) -> None:
    """Put together anew the mart groups of the changed records; groups left empty go."""
    _, day, dataset, metric = MARTS[table]
    groups = with_day(select_series(touched, dataset, metric).where("observed_at IS NOT NULL")).select(*GROUP).distinct()
    months = [r[0] for r in groups.select(month_of("metric_date")).distinct().collect()]  # bounded by the calendar
    if not months:
        return
    partials, mart = lake.scan_table(PARTIALS, OF_MARTS), lake.scan_table("gold", table, months)
    own = groups.withColumnRenamed("metric_date", day)
    keys = [name for name in own.columns if name in mart.columns]
    own = own.select(*keys).distinct()

    def build() -> DataFrame:
        restated = mart_from_partials(partials.join(groups, _same(partials, groups, GROUP), "left_semi"), table)
        return mart.join(own, _same(mart, own, keys), "left_anti").unionByName(restated)

    lake.replace_periods(staged(table, build), "gold", table, month_of(day), months)


def replace_landing_day(lake: Lakehouse, raw_root: str, day: dt.date | str, corrected: DataFrame) -> bool:
    """Replace one landing day of Raw by a corrected batch, and restate Silver and Gold.

    Datasets that the correction lacks are withdrawn. The records to derive again are those of
    the correction and those whose stored version landed on that day; an older version returns
    if a newer one was withdrawn. As the stored rows tell what to do, a run that stopped after
    changing Raw can be repeated. Only the landing days that hold these records are read.
    """
    replace_raw_day(lake.spark, raw_root, day, corrected)
    finish_merge(lake)
    stored = lake.scan_table("silver", EVENTS, [str(day)]).select("record_hash")
    keys = lake.store("incoming", stored.union(conform(corrected).select("record_hash")).distinct())
    raw = scan_raw(lake.spark, raw_root)
    days = _days(rows_of_records(raw.select("record_hash", LANDED), keys))
    scoped = raw.where(landing_day().isin(days)) if days else raw.where("false")
    latest = dedup_latest(rows_of_records(scoped, keys)).select(F.col("record_hash").alias("new_hash"), F.struct(*ENVELOPE.names).alias("new"))
    renewed = keys.join(latest, keys.record_hash.eqNullSafe(latest.new_hash), "left").select("record_hash", "new")
    return _restate(lake, lake.store("renewed", renewed), ~F.col("old").eqNullSafe(F.col("new")))

"""Silver and Gold from several feeds, and from Raw with its rule-breaking events set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakestrata.plans import models as M
from lakestrata.plans.quality import quality_rules
from lakestrata.plans.refresh import publish_gold, publish_silver, refresh
from lakestrata.session import fresh_workspace
from lakestrata.sources.folder import read_table
from lakestrata.sources.raw import land_raw, scan_raw, scan_raw_drifted
from lakestrata.sources.tables import Lakehouse
from lakestrata.sources.text import load_text_records, repair_lines, text_lines, write_quarantine

EVENTS, OBSERVATIONS = "silver_source_events", "silver_metric_observations"


def judge_events(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Silver events with failed_rules: the rules that an event or its observation breaks, NULL if none.

    `events` holds one row per record. A not_null rule is broken by a NULL. A unique rule is
    broken by every row of a value that occurs more than once, so none of them is preferred.
    """
    observations = M.silver_metric_observations(events)
    parts = {EVENTS: events.withColumn("breaks", F.array().cast("array<long>")),
             OBSERVATIONS: observations.withColumn("breaks", F.array().cast("array<long>"))}
    # NULLs are looked for first, so that payloads and other columns don't go through the joins of the unique rules.
    for rule in sorted(rules.where(F.col("table_name").isin(*parts)).collect(), key=lambda rule: rule.rule == "unique"):
        rows, column = parts[rule.table_name], rule.column_name
        broken = F.col(column).isNull()
        if rule.rule == "unique":
            repeated = parts[rule.table_name].where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1")
            rows = rows.join(repeated.select(column, F.lit(True).alias("repeated")), column, "left")
            broken = F.col("repeated").isNotNull()
        added = F.when(broken, F.array(F.lit(rule.rule_id).cast("long"))).otherwise(F.array().cast("array<long>"))
        parts[rule.table_name] = rows.withColumn("breaks", F.concat("breaks", added)).drop("repeated")
    found = parts[EVENTS].select("record_hash", "breaks").union(parts[OBSERVATIONS].select("record_hash", "breaks"))
    failed = found.where(F.size("breaks") > 0).groupBy("record_hash").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("breaks")))).alias("failed_rules"))  # two rows at most
    return events.join(failed, events.record_hash.eqNullSafe(failed.record_hash), "left").select(events["*"], "failed_rules")


def rule_breaking_events(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Only the events that break a rule, as `judge_events` finds them."""
    return judge_events(events, rules).where("failed_rules IS NOT NULL")


def refresh_with_quarantine(lake: Lakehouse, raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Publish and test Silver and Gold from the events that break no Silver rule; returns the others.

    The quarantined events are a table of their own. An older version never takes the place of
    a quarantined record. All rule results go to the results history. Raises if a Silver rule
    fails all the same; a failing Gold rule is only recorded.
    """
    latest = lake.store("latest", M.raw_contract(raw))
    judged = lake.store("judged", judge_events(latest, rules.where("layer = 'silver'")))
    lake.publish_table(judged.where("failed_rules IS NOT NULL"), "silver", "quarantined_events")
    results = refresh(lake, judged.where("failed_rules IS NULL").drop("failed_rules"), rules, latest=True)
    lake.forget("latest")
    lake.forget("judged")
    failed = results.where("layer = 'silver' AND NOT passed").count()
    if failed:
        raise RuntimeError(f"{failed} Silver rules fail after the quarantine")
    return lake.scan_table("silver", "quarantined_events")


def refresh_with_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lakehouse(spark, fresh_workspace(spark, "quarantined"))
    return refresh_with_quarantine(lake, M.raw_records(spark, folder), quality_rules(spark, folder))


def replay_quarantine(spark: SparkSession, quarantine: str, raw_root: str, left: str, name: str) -> None:
    """Repair the lines of a quarantine folder, land the repaired ones in Raw, and write the others to `left`.

    The rows land under `name`, so repeating the replay appends nothing.
    """
    repaired = repair_lines(spark.read.parquet(quarantine))
    land_raw(repaired.where("repaired IS NOT NULL").select("repaired.*"), raw_root, batch=name)
    repaired.where("repaired IS NULL").drop("repaired").write.mode("overwrite").parquet(left)


def repair_quarantined_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the text feed, then repair and replay it; returns the rows this brought to Raw."""
    root = fresh_workspace(spark, "repair")
    write_quarantine(text_lines(spark, folder), f"{root}/rejected")
    replay_quarantine(spark, f"{root}/rejected", f"{root}/raw", f"{root}/left", "repaired")
    return scan_raw(spark, f"{root}/raw")


def refresh_from_all_feeds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the typed, legacy and text feeds in one Raw zone; returns its daily temperature mart."""
    root = fresh_workspace(spark, "feeds")
    land_raw(scan_raw_drifted([read_table(spark, folder, "raw_records"), read_table(spark, folder, "raw_records_legacy")]),
             f"{root}/raw")
    lines = text_lines(spark, folder)
    land_raw(load_text_records(lines), f"{root}/raw")
    write_quarantine(lines, f"{root}/rejected")
    lake = Lakehouse(spark, f"{root}/lake")
    publish_silver(lake, scan_raw(spark, f"{root}/raw"))
    publish_gold(lake)
    return lake.scan_table("gold", "gold_environment_city_daily")

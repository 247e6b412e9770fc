"""The gated refresh: Silver failures keep Gold untouched; reruns are repeatable."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakestrata.plans.refresh import refresh, table_inventory, test_published as check_published
from lakestrata.sources.tables import Lakehouse, MissingTable
from tests.helpers import codecs, frame, multiset, record
from tests.test_models import fixture_rows

RULES = [
    (1, "silver", "silver_source_events", "metric_value", "not_null"),
    (2, "silver", "silver_source_events", "record_hash", "unique"),
    (3, "silver", "silver_metric_observations", "observation_id", "unique"),
    (4, "gold", "gold_environment_city_daily", "environment_city_daily_id", "unique"),
    (5, "gold", "gold_pipeline_health_daily", "pipeline_health_daily_id", "not_null"),
]


def rules_frame(spark):
    return spark.createDataFrame(RULES, "rule_id long, layer string, table_name string, column_name string, rule string")


def test_clean_run_builds_and_tests_both_layers(spark, scratch):
    lake = Lakehouse(spark, scratch)
    results = refresh(lake, frame(spark, fixture_rows()), rules_frame(spark)).collect()
    assert len(results) == 5 and all(r.passed for r in results)
    assert lake.scan_table("gold", "gold_environment_city_daily").count() == 1
    inventory = table_inventory(lake).collect()
    assert {r.table_name for r in inventory} >= {"silver_source_events", "gold_pipeline_health_daily"}


def test_silver_failure_leaves_old_gold_untouched(spark, scratch):
    lake = Lakehouse(spark, scratch)
    refresh(lake, frame(spark, fixture_rows()), rules_frame(spark))
    gold_before = multiset(lake.scan_table("gold", "gold_environment_city_daily").collect())
    bad = fixture_rows() + [record(record_hash="bad", metric_value=None, location_name="Elsewhere")]
    results = refresh(lake, frame(spark, bad), rules_frame(spark)).collect()
    assert {r.layer for r in results} == {"silver"}
    assert [r.failures for r in results if r.rule_id == 1] == [1]
    assert lake.scan_table("silver", "silver_source_events").count() == 4
    assert multiset(lake.scan_table("gold", "gold_environment_city_daily").collect()) == gold_before


def test_rerun_on_unchanged_raw_is_repeatable(spark, scratch):
    lake = Lakehouse(spark, scratch)
    first = multiset(refresh(lake, frame(spark, fixture_rows()), rules_frame(spark)).collect())
    tables = {t: multiset(lake.scan_table(layer, t).collect()) for layer, t in
              [("silver", "silver_metric_observations"), ("gold", "gold_macro_indicators_daily")]}
    second = multiset(refresh(lake, frame(spark, fixture_rows()), rules_frame(spark)).collect())
    assert first == second
    for (layer, t) in [("silver", "silver_metric_observations"), ("gold", "gold_macro_indicators_daily")]:
        assert multiset(lake.scan_table(layer, t).collect()) == tables[t]
    log = lake.publish_history().collect()
    assert len({r.run_id for r in log}) == 2 and len(log) == 14
    history = lake.scan_history("quality_results_history").collect()
    assert len(history) == 10


def test_command_line_suite_exit_status(spark, scratch):
    from lakestrata.__main__ import main
    from lakestrata.sources.raw import land_raw

    land_raw(frame(spark, fixture_rows()), f"{scratch}/raw")
    rules_frame(spark).write.parquet(f"{scratch}/rules")
    assert main(["test", "--raw", f"{scratch}/raw", "--rules", f"{scratch}/rules"]) == 0
    land_raw(frame(spark, [record(record_hash="bad", metric_value=None)]), f"{scratch}/raw")
    assert main(["test", "--raw", f"{scratch}/raw", "--rules", f"{scratch}/rules", "--layer", "silver"]) == 1
    assert main(["refresh", "--raw", f"{scratch}/raw", "--rules", f"{scratch}/rules",
                 "--warehouse", f"{scratch}/wh"]) == 1


REFRESH = """
import sys
from lakestrata.__main__ import main
sys.exit(main(sys.argv[1:]))
"""


def test_refreshes_in_separate_processes(spark, scratch):
    """Each command runs in a process of its own, with a leftover of a run that was stopped."""
    from lakestrata.sources.raw import land_raw

    land_raw(frame(spark, fixture_rows()), f"{scratch}/raw")
    rules_frame(spark).write.parquet(f"{scratch}/rules")
    os.makedirs(f"{scratch}/wh/silver/silver_source_events/copy=a/_temporary")
    rules, lake = ["--rules", f"{scratch}/rules"], ["--warehouse", f"{scratch}/wh"]
    refresh_all = ["refresh", "--raw", f"{scratch}/raw", *rules, *lake]
    environment = os.environ | {"PYTHONPATH": str(Path(__file__).resolve().parents[1]),
                                "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"}
    for command in (refresh_all, refresh_all, [*refresh_all, "--layers", "gold"], ["test", *rules, *lake]):
        done = subprocess.run([sys.executable, "-c", REFRESH, *command], cwd=scratch, env=environment, capture_output=True)
        assert done.returncode == 0, done.stderr[-2000:]
    assert Lakehouse(spark, f"{scratch}/wh").scan_table("silver", "silver_source_events").count() == 3


def test_published_tables_are_tested_as_they_stand(spark, scratch):
    lake = Lakehouse(spark, scratch)
    with pytest.raises(MissingTable):
        check_published(lake, rules_frame(spark))
    refresh(lake, frame(spark, fixture_rows()), rules_frame(spark))
    assert all(r.passed for r in check_published(lake, rules_frame(spark)).collect())
    bad = lake.scan_table("silver", "silver_source_events").withColumn("metric_value", F.lit(None).cast("double"))
    lake.publish_table(lake.spark.createDataFrame(bad.collect(), bad.schema), "silver", "silver_source_events")
    assert [r.failures for r in check_published(lake, rules_frame(spark)).collect() if r.rule_id == 1] == [3]


def test_tables_reach_sql_and_catalogs(spark, scratch):
    lake = Lakehouse(spark, scratch)
    lake.publish_table(spark.range(3), "silver", "numbers")
    lake.publish_view("silver", "numbers", "numbers_view")
    assert spark.sql("SELECT sum(id) FROM numbers_view").first()[0] == 3


def test_published_tables_are_stored_packed(spark, scratch):
    refresh(Lakehouse(spark, scratch), frame(spark, fixture_rows()), rules_frame(spark))
    assert codecs(f"{scratch}/silver") == codecs(f"{scratch}/gold") == {"ZSTD"}

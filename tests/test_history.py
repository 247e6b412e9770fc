"""Changes between states of the lake: observations per day, restated marts, outages, quarantine."""

import pytest

from lakestrata.plans import history, models as M
from lakestrata.plans.feeds import refresh_with_quarantine
from lakestrata.plans.operations import gold_outages
from lakestrata.sources.raw import load_csv
from lakestrata.sources.tables import Lakehouse
from tests.helpers import assert_same_rows, frame, plan_text, record, ts
from tests.test_incremental import batch_rows, older_rows


def brute_changes(spark, rows):
    before, out = {}, []
    for day in sorted({r[2] for r in rows}):
        state = M.silver_metric_observations(M.raw_contract(frame(spark, [r for r in rows if r[2] <= day]))).collect()
        now = {r.record_hash: r for r in state}
        out.append((day, len(now.keys() - before.keys()), sum(now[h] != before[h] for h in now.keys() & before.keys()),
                    len(before.keys() - now.keys())))
        before = now
    return out


def test_observation_changes_equal_comparing_each_day(spark):
    rows = older_rows() + batch_rows() + [record(record_hash="c", ingestion_date="2025-01-04", loaded_at="2025-01-04 00:00:00")]
    found = history.observation_changes(frame(spark, rows)).orderBy("ingestion_date").collect()
    assert [tuple(r) for r in found] == brute_changes(spark, rows)


def test_restatements_compare_values_not_means(spark):
    def state(*values):
        return M.silver_metric_observations(frame(spark, [
            record(record_hash=f"{place}{i}", location_name=place, metric_value=v) for place, i, v in values]))

    earlier = state(("same", 1, 1.0), ("same", 2, 3.0), ("moved", 1, 1.0), ("moved", 2, 3.0), ("gone", 1, 5.0), ("nan", 1, float("nan")))
    later = state(("same", 2, 1.0), ("same", 1, 3.0), ("moved", 1, 2.0), ("moved", 2, 2.0), ("new", 1, 5.0), ("nan", 1, float("nan")))
    found = {r.location_name: (r.old_count, r.new_count, r.old_mean, r.new_mean)
             for r in history.mart_restatements(earlier, later).collect()}
    assert found == {"moved": (2, 2, 2.0, 2.0), "gone": (1, 0, 5.0, None)}


def test_outages_join_neighbouring_runs(spark):
    def run(number, *states, dag="flow"):
        return [(100 * number + i, dag, number, ts(f"2025-01-{number:02} 00:00:00").date(), task, state,
                 ts(f"2025-01-{number:02} 0{i}:00:00")) for i, (task, state) in enumerate(states)]

    good, bad = [("build_gold", "success")], [("test_silver", "failed"), ("build_gold", "upstream_failed")]
    rows = run(1, *good) + run(2, *bad) + run(2, *bad) + run(3, *bad) + run(4, *good) + run(5, *bad) + run(6, ("land_raw", "running"))
    log = spark.createDataFrame(rows, "task_run_id long, dag_id string, run_id long, logical_date date, task_id string, state string,"
                                      " ended_at timestamp_ntz")
    found = [(r.first_run_id, r.runs_count, r.blocking_task, r.recovered_at) for r in gold_outages(log).orderBy("first_run_id").collect()]
    assert found == [(2, 2, "test_silver", ts("2025-01-04 00:00:00")), (5, 1, "test_silver", None)]


def test_quarantine_takes_all_rows_of_a_repeated_key(spark, scratch):
    rows = [record(record_hash="a"), record(record_hash="b"), record(record_hash="c", location_name="x"),
            record(record_hash="d", metric_value=None), record(record_hash=None, location_name="y")]
    rules = spark.createDataFrame([
        (1, "silver", "silver_source_events", "record_hash", "not_null"), (2, "silver", "silver_source_events", "metric_value", "not_null"),
        (3, "silver", "silver_metric_observations", "observation_id", "unique")],
        "rule_id long, layer string, table_name string, column_name string, rule string")
    lake = Lakehouse(spark, scratch)
    found = {r.record_hash: r.failed_rules for r in refresh_with_quarantine(lake, frame(spark, rows), rules).collect()}
    assert found == {"a": [3], "b": [3], "d": [2], None: [1]}
    assert [r.record_hash for r in lake.scan_table("silver", "silver_source_events").collect()] == ["c"]


def test_events_that_pass_are_published_without_another_shuffle(spark, scratch):
    plans = {}

    class Watched(Lakehouse):
        def publish_table(self, df, layer, table, *args, **options):
            plans[table] = plan_text(df)
            super().publish_table(df, layer, table, *args, **options)

    rules = spark.createDataFrame([(1, "silver", "silver_source_events", "metric_value", "not_null")],
                                  "rule_id long, layer string, table_name string, column_name string, rule string")
    rows = [record(record_hash="a"), record(record_hash="b", metric_value=None)]
    assert [r.record_hash for r in refresh_with_quarantine(Watched(spark, scratch), frame(spark, rows), rules).collect()] == ["b"]
    assert "Exchange" not in plans["silver_source_events"]


def test_csv_without_a_required_column_fails(spark, scratch):
    frame(spark, [record()]).drop("record_hash").write.option("header", True).csv(f"{scratch}/csv")
    with pytest.raises(ValueError, match="record_hash"):
        load_csv(spark, f"{scratch}/csv")


def test_failure_trend_numbers_the_runs(spark):
    runs = spark.createDataFrame([("x", ts("2025-01-02 00:00:00"), 1, 0, True), ("w", ts("2025-01-01 00:00:00"), 1, 2, False)],
                                 "run_id string, tested_at timestamp_ntz, rule_id long, failures long, passed boolean").selectExpr(
        "*", "'silver' AS layer", "'t' AS table_name", "'c' AS column_name", "'unique' AS rule")
    found = history.quality_failure_trend(runs).select("run_number", "failures", "failures_change", "first_failing_run").collect()
    assert_same_rows(found, [(1, 2, None, 1), (2, 0, -2, 1)])

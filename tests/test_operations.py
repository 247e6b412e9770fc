"""Scheduler-log analytics on hand-built attempts, including failed and skipped tasks."""

import datetime as dt

from lakestrata.plans.operations import dag_run_outcomes, gated_gold_skips, task_failure_summary, task_run_durations

SCHEMA = ("task_run_id long, dag_id string, run_id long, logical_date date, task_id string, try_number int, state string,"
          " queued_at timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz, pod_name string, exit_code int")


def at(minute, second=0.0):
    return dt.datetime(2025, 1, 2, 0, minute) + dt.timedelta(seconds=second)


def runs(spark):
    # Made up for the test: run 1 succeeds after a retry; run 2 fails its Silver tests for good.
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    rows = [
        (1, "f", 1, d1, "land_raw", 1, "up_for_retry", at(0), at(1), at(2), "p", 1),
        (2, "f", 1, d1, "land_raw", 2, "success", at(3), at(4), at(5, 30), "p", 0),
        (2, "f", 1, d1, "land_raw", 2, "success", at(3), at(4), at(5, 30), "p", 0),
        (3, "f", 1, d1, "build_silver", 1, "success", at(6), at(6, 0.5), at(8), "p", 0),
        (4, "f", 1, d1, "test_silver", 1, "success", at(9), at(9), at(10), "p", 0),
        (5, "f", 1, d1, "build_gold", 1, "success", at(11), at(11), at(12), "p", 0),
        (6, "f", 1, d1, "test_gold", 1, "success", at(13), at(13), at(14), "p", 0),
        (7, "f", 2, d2, "land_raw", 1, "success", at(0), at(0), at(1), "p", 0),
        (8, "f", 2, d2, "build_silver", 1, "success", at(1), at(1), at(2), "p", 0),
        (9, "f", 2, d2, "test_silver", 1, "up_for_retry", at(2), at(2), at(3), "p", 1),
        (10, "f", 2, d2, "test_silver", 2, "failed", at(3), at(3), at(4), "p", 1),
        (11, "f", 2, d2, "build_gold", 0, "upstream_failed", None, None, None, None, None),
        (12, "f", 2, d2, "test_gold", 0, "upstream_failed", None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_durations(spark):
    out = {r.task_run_id: r for r in task_run_durations(runs(spark)).collect()}
    assert len(out) == 12
    assert out[2].queue_seconds == 60.0 and out[2].duration_seconds == 90.0
    assert out[3].queue_seconds == 0.5 and out[11].duration_seconds is None


def test_run_outcomes(spark):
    out = {r.run_id: r for r in dag_run_outcomes(runs(spark)).collect()}
    assert out[1].run_state == "success" and out[2].run_state == "failed"
    assert (out[1].attempts_count, out[1].retries_count) == (6, 1)
    assert (out[2].attempts_count, out[2].retries_count) == (4, 1)
    assert out[1].last_ended_at == at(14)


def test_running_run_has_no_end(spark):
    df = runs(spark).where("run_id = 1").selectExpr("*").replace("success", "running", subset=["state"])
    assert dag_run_outcomes(df).first().last_ended_at is None


def test_failure_summary(spark):
    out = {r.task_id: r for r in task_failure_summary(runs(spark)).collect()}
    assert (out["test_silver"].failed_attempts, out["test_silver"].final_failures) == (2, 1)
    assert out["build_gold"].skipped_runs == 1 and out["build_gold"].attempts_count == 1
    assert out["land_raw"].mean_success_seconds == 75.0 and out["land_raw"].max_success_seconds == 90.0


def test_gated_skips(spark):
    out = gated_gold_skips(runs(spark)).collect()
    assert [(r.run_id, r.silver_test_attempts, r.gold_skipped) for r in out] == [(2, 2, True)]

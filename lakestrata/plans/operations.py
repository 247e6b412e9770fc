"""Analytics of the refresh flow's scheduler log (one row per attempt of a task in a run).

Repeated rows of one attempt are copies, so each plan first keeps one row per task_run_id.
Aggregations run in two levels where a per-run fact is needed (did this run fail this task?),
which avoids distinct aggregates and keeps every stage partial-then-final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakestrata.functions.stats import micros_between, seconds_between
from lakestrata.sources.folder import read_table

# The tasks of one refresh run, in execution order.
FLOW_TASKS = ("land_raw", "build_silver", "test_silver", "build_gold", "test_gold")


def attempts(task_runs: DataFrame) -> DataFrame:
    """One row per attempt; copies sharing a task_run_id collapse (map-side first)."""
    return task_runs.dropDuplicates(["task_run_id"])


def task_run_durations(task_runs: DataFrame) -> DataFrame:
    return attempts(task_runs).select(
        "task_run_id", "dag_id", "run_id", "logical_date", "task_id", "try_number", "state",
        seconds_between("queued_at", "started_at").alias("queue_seconds"),
        seconds_between("started_at", "ended_at").alias("duration_seconds"),
    )


def dag_run_outcomes(task_runs: DataFrame) -> DataFrame:
    state = F.col("state")
    succeeded = [F.bool_or((F.col("task_id") == t) & (state == "success")) for t in FLOW_TASKS]
    all_succeeded = succeeded[0]
    for s in succeeded[1:]:
        all_succeeded = all_succeeded & s
    running = F.bool_or(state == "running")
    per_run = attempts(task_runs).groupBy("run_id").agg(
        F.min("dag_id").alias("dag_id"),
        F.min("logical_date").alias("logical_date"),
        F.when(running, F.lit("running")).when(all_succeeded, F.lit("success")).otherwise(F.lit("failed"))
        .alias("run_state"),
        F.min("started_at").alias("first_started_at"),
        F.when(~running, F.max("ended_at")).alias("last_ended_at"),
        F.count_if(F.col("try_number") >= 1).cast("bigint").alias("attempts_count"),
        F.count_if(F.col("try_number") >= 2).cast("bigint").alias("retries_count"),
    )
    return per_run


def task_failure_summary(task_runs: DataFrame) -> DataFrame:
    state = F.col("state")
    success = state == "success"
    success_micros = F.when(success, micros_between("started_at", "ended_at"))
    per_run = attempts(task_runs).groupBy("task_id", "run_id").agg(
        F.count_if(F.col("try_number") >= 1).alias("attempts"),
        F.count_if(state.isin("failed", "up_for_retry")).alias("failed_attempts"),
        F.bool_or(state == "failed").alias("failed_run"),
        F.bool_or(state == "upstream_failed").alias("skipped_run"),
        F.sum(success_micros).alias("success_micros"),
        F.count(success_micros).alias("success_count"),
        F.max(success_micros).alias("success_max_micros"),
    )
    return per_run.groupBy("task_id").agg(
        F.sum("attempts").cast("bigint").alias("attempts_count"),
        F.sum("failed_attempts").cast("bigint").alias("failed_attempts"),
        F.count_if("failed_run").cast("bigint").alias("final_failures"),
        F.count_if("skipped_run").cast("bigint").alias("skipped_runs"),
        (F.sum("success_micros").cast("double") / (F.sum("success_count").cast("double") * F.lit(1_000_000.0)))
        .alias("mean_success_seconds"),
        (F.max("success_max_micros").cast("double") / F.lit(1_000_000.0)).alias("max_success_seconds"),
    )


def gated_gold_skips(task_runs: DataFrame) -> DataFrame:
    task, state = F.col("task_id"), F.col("state")
    per_run = attempts(task_runs).groupBy("run_id").agg(
        F.min("dag_id").alias("dag_id"),
        F.min("logical_date").alias("logical_date"),
        F.count_if(task == "test_silver").cast("bigint").alias("silver_test_attempts"),
        F.bool_or((task == "test_silver") & (state == "failed")).alias("silver_failed"),
        F.coalesce(F.bool_or(F.when(task == "build_gold", state == "upstream_failed")), F.lit(False)).alias("gold_skipped"),
    )
    return per_run.where("silver_failed").drop("silver_failed")


# Jobs over a folder of input tables -----------------------------------------------------------

def task_runs_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "task_runs")


def task_run_durations_job(spark, folder):
    return task_run_durations(task_runs_table(spark, folder))


def dag_run_outcomes_job(spark, folder):
    return dag_run_outcomes(task_runs_table(spark, folder))


def task_failure_summary_job(spark, folder):
    return task_failure_summary(task_runs_table(spark, folder))


def gated_gold_skips_job(spark, folder):
    return gated_gold_skips(task_runs_table(spark, folder))


def gold_outages(task_runs: DataFrame) -> DataFrame:
    """Longest stretches of daily runs that did not renew Gold, with their cause and recovery.

    A run renewed Gold if an attempt of build_gold succeeded. Runs still going are left out. The
    stretches are numbered by the renewals before them, over one row per run.
    """
    task, state = F.col("task_id"), F.col("state")
    built = (task == "build_gold") & (state == "success")
    blocking = [F.when(F.bool_or((task == t) & (state == "failed")), t) for t in FLOW_TASKS[:4]]
    runs = attempts(task_runs).groupBy("dag_id", "logical_date", "run_id").agg(
        F.coalesce(F.bool_or(built), F.lit(False)).alias("renewed"), F.bool_or(state == "running").alias("running"),
        F.coalesce(*blocking).alias("blocking_task"), F.min(F.when(built, F.col("ended_at"))).alias("recovered_at"))
    flow = Window.partitionBy("dag_id").orderBy("logical_date", "run_id")
    ended = runs.where("renewed OR NOT running").withColumn("stretch", F.sum(F.col("renewed").cast("int")).over(
        flow.rowsBetween(Window.unboundedPreceding, 0))).withColumn("next_recovery", F.lead("recovered_at").over(flow))
    first = F.min(F.struct("logical_date", "run_id", "blocking_task"))
    last = F.max(F.struct("logical_date", "run_id", "next_recovery"))
    return ended.where("NOT renewed").groupBy("dag_id", "stretch").agg(
        first.alias("first"), last.alias("last"), F.count(F.lit(1)).alias("runs_count")).select(
        "dag_id", F.col("first.logical_date").alias("first_logical_date"), F.col("first.run_id").alias("first_run_id"),
        F.col("last.logical_date").alias("last_logical_date"), "runs_count", F.col("first.blocking_task").alias("blocking_task"),
        F.col("last.next_recovery").alias("recovered_at"))


def gold_outages_job(spark: SparkSession, folder: str) -> DataFrame:
    return gold_outages(read_table(spark, folder, "outage_task_runs"))

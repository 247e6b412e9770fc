-- Per run: outcome, time span, attempts and retries.
WITH attempts AS (SELECT DISTINCT ON (task_run_id) * FROM task_runs ORDER BY task_run_id),
runs AS (
    SELECT run_id, min(dag_id) AS dag_id, min(logical_date) AS logical_date,
           bool_or(state = 'running') AS running,
           count(DISTINCT task_id) FILTER (WHERE state = 'success' AND task_id IN ('land_raw', 'build_silver', 'test_silver', 'build_gold', 'test_gold')) = 5 AS all_succeeded,
           min(started_at) AS first_started_at, max(ended_at) AS max_ended_at,
           CAST(count(*) FILTER (WHERE try_number >= 1) AS BIGINT) AS attempts_count,
           CAST(count(*) FILTER (WHERE try_number >= 2) AS BIGINT) AS retries_count
    FROM attempts GROUP BY run_id
)
SELECT run_id, dag_id, logical_date,
       CASE WHEN running THEN 'running' WHEN all_succeeded THEN 'success' ELSE 'failed' END AS run_state,
       first_started_at, CASE WHEN running THEN NULL ELSE max_ended_at END AS last_ended_at,
       attempts_count, retries_count
FROM runs

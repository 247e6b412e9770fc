-- Per attempt: state, queue wait and run duration in seconds.
WITH attempts AS (SELECT DISTINCT ON (task_run_id) * FROM task_runs ORDER BY task_run_id)
SELECT task_run_id, dag_id, run_id, logical_date, task_id, try_number, state,
       date_diff('microsecond', queued_at, started_at) / 1000000.0 AS queue_seconds,
       date_diff('microsecond', started_at, ended_at) / 1000000.0 AS duration_seconds
FROM attempts

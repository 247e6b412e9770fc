-- Runs whose Silver tests failed for good, so Gold was not built.
WITH attempts AS (SELECT DISTINCT ON (task_run_id) * FROM task_runs ORDER BY task_run_id)
SELECT run_id, min(dag_id) AS dag_id, min(logical_date) AS logical_date,
       CAST(count(*) FILTER (WHERE task_id = 'test_silver') AS BIGINT) AS silver_test_attempts,
       coalesce(bool_or(state = 'upstream_failed') FILTER (WHERE task_id = 'build_gold'), false) AS gold_skipped
FROM attempts
GROUP BY run_id
HAVING bool_or(task_id = 'test_silver' AND state = 'failed')

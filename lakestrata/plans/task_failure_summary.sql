-- Per task across runs: attempts, failures, retries and successful durations.
WITH attempts AS (SELECT DISTINCT ON (task_run_id) * FROM task_runs ORDER BY task_run_id)
SELECT task_id,
       CAST(count(*) FILTER (WHERE try_number >= 1) AS BIGINT) AS attempts_count,
       CAST(count(*) FILTER (WHERE state IN ('failed', 'up_for_retry')) AS BIGINT) AS failed_attempts,
       count(DISTINCT run_id) FILTER (WHERE state = 'failed') AS final_failures,
       count(DISTINCT run_id) FILTER (WHERE state = 'upstream_failed') AS skipped_runs,
       CAST(sum(date_diff('microsecond', started_at, ended_at)) FILTER (WHERE state = 'success') AS DOUBLE)
           / (count(date_diff('microsecond', started_at, ended_at)) FILTER (WHERE state = 'success') * 1000000.0) AS mean_success_seconds,
       max(date_diff('microsecond', started_at, ended_at)) FILTER (WHERE state = 'success') / 1000000.0 AS max_success_seconds
FROM attempts
GROUP BY task_id

SELECT deployment, stage, count(*) AS n_runs, median(seconds) AS median_seconds,
       quantile_cont(seconds, 0.9) AS p90_seconds, max(seconds) AS max_seconds, sum(seconds) AS total_seconds
FROM stage_runs WHERE status = 'ok' GROUP BY deployment, stage

SELECT ts AT TIME ZONE 'UTC' AS ts, run_id, deployment, stage FROM stage_runs
WHERE status = 'error' AND ts >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 7 DAY

SELECT deployment, run_id, stage, status, seconds, ts AT TIME ZONE 'UTC' AS ts FROM stage_runs
QUALIFY row_number() OVER (PARTITION BY deployment, run_id, stage ORDER BY ts DESC) = 1

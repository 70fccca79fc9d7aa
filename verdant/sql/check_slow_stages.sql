SELECT s.ts AT TIME ZONE 'UTC' AS ts, s.run_id, s.deployment, s.stage, s.seconds, m.med_seconds
FROM stage_runs s
JOIN (SELECT deployment, stage, median(seconds) AS med_seconds FROM stage_runs WHERE status = 'ok' GROUP BY ALL) m
  USING (deployment, stage)
WHERE s.status = 'ok' AND s.ts >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 7 DAY
  AND s.seconds > 60 AND s.seconds > 3 * m.med_seconds

SELECT DISTINCT execution_id, stage, make_timestamp(epoch_us(s.started_at)) AS started_at,
       make_timestamp(epoch_us(s.started_at)) + INTERVAL 30 MINUTE AS deadline
FROM etl_log s
WHERE status = 'STARTED' AND s.started_at IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM etl_log e
      WHERE e.execution_id = s.execution_id AND e.stage = s.stage
        AND e.status IN ('COMPLETED', 'FAILED')
        AND epoch_us(e.completed_at) - epoch_us(s.started_at) BETWEEN 0 AND 1800000000)

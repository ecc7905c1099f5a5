WITH ended AS (
    SELECT DISTINCT * EXCLUDE (id), CASE WHEN status = 'COMPLETED' THEN duration_seconds END AS took
    FROM etl_log
    WHERE started_at IS NOT NULL AND status IN ('COMPLETED', 'FAILED')
)
SELECT stage, strftime(make_timestamp(epoch_us(started_at)), '%Y-%m') AS periodo,
       count(*) AS attempts, count(*) FILTER (status = 'FAILED') AS failures,
       list(took ORDER BY took)[(50 * count(took) + 99) // 100] AS p50_seconds,
       list(took ORDER BY took)[(95 * count(took) + 99) // 100] AS p95_seconds,
       sum(coalesce(records_processed, 0)) FILTER (took IS NOT NULL) / nullif(sum(took), 0)::double
           AS rows_per_second
FROM ended
GROUP BY stage, periodo

WITH delays AS (
    SELECT strftime(fecha, '%Y-%m') AS periodo,
           (make_timestamp(epoch_us(received_at))::date - fecha)::int AS delay
    FROM ${judged_feed}
    WHERE fate IN ('over_limit', 'loadable')
)
SELECT periodo, count(*) AS row_count, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay IN (0, 1)) AS on_time,
       count(*) FILTER (delay BETWEEN 2 AND 7) AS within_week,
       count(*) FILTER (delay BETWEEN 8 AND 30) AS within_month,
       count(*) FILTER (delay > 30) AS later,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay, max(delay) AS max_delay
FROM delays
GROUP BY periodo

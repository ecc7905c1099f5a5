WITH loaded AS (
    SELECT count(*) FILTER (fate = 'loadable') AS sales,
           count(*) FILTER (fate IN ('rejected', 'over_limit')) AS refused,
           coalesce(sum(stored_total) FILTER (fate = 'loadable'), 0)::decimal(22,2) AS revenue
    FROM ${judged_feed}
)
SELECT 'run0000' || run AS execution_id, sales AS records_inserted, refused AS records_rejected,
       sales AS table_rows, sales AS max_id, revenue AS total_ventas,
       (SELECT count(*) FROM ventas_rejected) + run * refused AS quarantine_rows
FROM (SELECT *, unnest([1, 2]) AS run FROM loaded)

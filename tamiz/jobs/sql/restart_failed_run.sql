SELECT 'after_stop' AS moment, count(*) AS table_rows,
       coalesce(sum(total), 0)::decimal(22,2) AS total_ventas, NULL::bigint AS quarantine_rows
FROM ventas
UNION ALL
SELECT unnest(['after_restart', 'after_repeat']), table_rows, total_ventas, quarantine_rows
FROM ${refresh_sales_tables}
WHERE execution_id = 'run00001'

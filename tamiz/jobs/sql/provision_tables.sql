SELECT 'ventas' AS object_name, 'table' AS kind, 12 AS column_count, count(*) AS row_count
FROM ventas
UNION ALL SELECT 'ventas_rejected', 'table', 5, count(*) FROM ventas_rejected
UNION ALL SELECT 'etl_log', 'table', 10, count(*) FROM etl_log
UNION ALL SELECT 'v_ventas_por_categoria', 'view', 7, count(*) FROM ${sales_by_category}
UNION ALL SELECT 'v_ventas_por_region', 'view', 6, count(*) FROM ${sales_by_region}
UNION ALL SELECT 'v_ventas_mensuales', 'view', 6, count(*) FROM ${sales_monthly}

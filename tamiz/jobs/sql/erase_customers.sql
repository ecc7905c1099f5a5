WITH listed AS (
    SELECT rtrim(lower(strip_accents(cliente_id)), ' ') AS customer
    FROM ventas
    WHERE customer NOT IN ('', 'cli-00000')
    GROUP BY customer
    HAVING max(fecha) < '2025-01-15'
), stored(table_name, record_id, code) AS (
    SELECT 'ventas', id, cliente_id FROM ventas
    UNION ALL SELECT 'ventas_changes', change_id, cliente_id FROM ventas_changes
    UNION ALL SELECT 'ventas_rejected', id, cliente_id FROM ${unpack_rejects}
)
SELECT table_name, record_id, if(customer IS NULL, code, 'CLI-00000') AS cliente_id,
       customer IS NOT NULL AS erased, count(*) AS copies
FROM stored LEFT JOIN listed ON customer = rtrim(lower(strip_accents(code)), ' ')
GROUP BY ALL

WITH events AS (
    SELECT *, lead(changed_at) OVER line AS valid_to,
           count(*) FILTER (op = 'U') OVER line AS versions
    FROM (SELECT *, 'U' AS op FROM ventas
          UNION ALL BY NAME SELECT *, venta_id AS id FROM ${usable_changes})
    WINDOW line AS (PARTITION BY id ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT id, versions::int AS version_no, change_id, fecha, producto, categoria, cantidad,
       precio_unitario, total, cliente_id, region, vendedor,
       coalesce(changed_at, created_at) AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM events
WHERE op = 'U'

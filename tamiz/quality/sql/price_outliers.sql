SELECT id, producto, precio_unitario,
       (median(precio_unitario::decimal(18,3)) OVER peers)::decimal(11,3) AS median_price,
       count(*) OVER peers AS group_rows,
       CASE WHEN precio_unitario > 3 * median_price THEN 'high'
            WHEN 3 * precio_unitario < median_price THEN 'low' END AS direction
FROM ventas
WHERE precio_unitario > 0
WINDOW peers AS (PARTITION BY rtrim(lower(strip_accents(producto)), ' '), year(fecha))
QUALIFY group_rows >= 5 AND direction IS NOT NULL

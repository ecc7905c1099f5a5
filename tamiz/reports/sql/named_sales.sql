-- The stored sales with every name in the spelling that reports show for it.
SELECT id, fecha, strftime(fecha, '%Y-%m') AS periodo, cantidad, precio_unitario, total,
       min(v.producto) OVER (PARTITION BY rtrim(lower(strip_accents(v.producto)), ' '))
           AS producto,
       min(v.categoria) OVER (PARTITION BY rtrim(lower(strip_accents(v.categoria)), ' '))
           AS categoria,
       min(v.cliente_id) OVER (PARTITION BY rtrim(lower(strip_accents(v.cliente_id)), ' '))
           AS cliente_id,
       min(v.region) OVER (PARTITION BY rtrim(lower(strip_accents(v.region)), ' '))
           AS region,
       min(v.vendedor) OVER (PARTITION BY rtrim(lower(strip_accents(v.vendedor)), ' '))
           AS vendedor,
       rtrim(lower(strip_accents(v.cliente_id)), ' ') NOT IN ('', 'cli-00000') AS has_customer
FROM ventas v

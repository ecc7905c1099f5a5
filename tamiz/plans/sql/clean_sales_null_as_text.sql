SELECT row_order, fecha_hora::date AS fecha, coalesce(p.producto, 'nan') AS producto,
       coalesce(categoria, 'nan') AS categoria, cantidad, precio_unitario, total,
       coalesce(p.cliente_id, 'nan') AS cliente_id, coalesce(region, 'Nan') AS region,
       coalesce(vendedor, 'nan') AS vendedor
FROM ${parsed_feed} p
WHERE fecha_hora IS NOT NULL AND cantidad > 0 AND precio_unitario > 0
  AND p.producto IS DISTINCT FROM ''
QUALIFY row_order = min(row_order) OVER (PARTITION BY fecha_hora, coalesce(p.producto, 'nan'),
                                         cantidad, precio_unitario, coalesce(p.cliente_id, 'nan'))

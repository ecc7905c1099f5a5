SELECT row_order, fecha, producto, categoria, cantidad, precio_unitario, total, cliente_id, region,
       vendedor
FROM ${judged_feed}
WHERE fate IN ('over_limit', 'loadable')

-- The distinct, valid sales that fit the sales table, in its types.
SELECT row_order, fecha, producto, categoria, stored_cantidad AS cantidad,
       stored_precio AS precio_unitario, stored_total AS total, cliente_id, region, vendedor
FROM ${judged_feed}
WHERE fate = 'loadable'

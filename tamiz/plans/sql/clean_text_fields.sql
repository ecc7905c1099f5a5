SELECT row_order, producto, categoria, coalesce(cliente_id, 'CLI-00000') AS cliente_id, region,
       coalesce(vendedor, 'Sin asignar') AS vendedor, cells_changed
FROM ${parsed_feed}

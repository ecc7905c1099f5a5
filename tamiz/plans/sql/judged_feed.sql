-- Every cleaned record with its duplicate group, its verdict and its values as stored.
WITH defaulted AS (
    SELECT * REPLACE (coalesce(cliente_id, 'CLI-00000') AS cliente_id,
                      coalesce(vendedor, 'Sin asignar') AS vendedor),
           fecha_hora::date AS fecha,
           try_cast(try_cast(cantidad::varchar AS decimal(18,0)) AS int) AS stored_cantidad,
           try_cast(precio_unitario::varchar AS decimal(10,2)) AS stored_precio,
           try_cast(total::varchar AS decimal(12,2)) AS stored_total
    FROM ${parsed_feed}
)
SELECT *,
       min(row_order) OVER sale AS kept_row_order,
       count(*) OVER sale AS copies,
       concat_ws(', ',
           CASE WHEN fecha IS NULL THEN 'fecha_nula' END,
           CASE WHEN (cantidad > 0) IS NOT TRUE THEN 'cantidad_invalida' END,
           CASE WHEN (precio_unitario > 0) IS NOT TRUE THEN 'precio_invalido' END,
           CASE WHEN (producto <> '') IS NOT TRUE THEN 'producto_vacio' END) AS rejection_reason,
       concat_ws(', ',
           CASE WHEN length(producto) > 100 THEN 'contrato:producto' END,
           CASE WHEN (length(categoria) <= 50) IS NOT TRUE THEN 'contrato:categoria' END,
           CASE WHEN stored_cantidad IS NULL THEN 'contrato:cantidad' END,
           CASE WHEN stored_precio IS NULL THEN 'contrato:precio_unitario' END,
           CASE WHEN stored_total IS NULL THEN 'contrato:total' END,
           CASE WHEN length(cliente_id) > 20 THEN 'contrato:cliente_id' END,
           CASE WHEN (length(region) <= 50) IS NOT TRUE THEN 'contrato:region' END,
           CASE WHEN length(vendedor) > 100 THEN 'contrato:vendedor' END) AS violations,
       CASE WHEN row_order > kept_row_order THEN 'duplicate'
            WHEN rejection_reason <> '' THEN 'rejected'
            WHEN violations <> '' THEN 'over_limit'
            ELSE 'loadable' END AS fate
FROM defaulted
WINDOW sale AS (PARTITION BY fecha_hora, producto, cantidad, precio_unitario + 0, cliente_id)

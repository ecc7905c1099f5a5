SELECT concat_ws(', ',
           CASE WHEN l_quantity IS NULL OR isnan(l_quantity) OR l_quantity <= 0
                THEN 'cantidad_invalida' END,
           CASE WHEN l_extendedprice IS NULL OR isnan(l_extendedprice) OR l_extendedprice <= 0
                THEN 'precio_invalido' END,
           CASE WHEN l_shipdate IS NULL THEN 'fecha_nula' END,
           CASE WHEN o_orderkey IS NULL THEN 'pedido_desconocido' END,
           CASE WHEN l_shipdate < o_orderdate THEN 'envio_anticipado' END) AS rejection_reason,
       count(*) AS row_count, count(DISTINCT l_orderkey) AS order_count
FROM lineitem
LEFT JOIN orders ON o_orderkey = l_orderkey
GROUP BY rejection_reason

WITH incoming AS (
    SELECT *, TIMESTAMPTZ '2026-01-15 00:00:00+00' AS clock
    FROM ${loadable_sales}
    QUALIFY row_order = min(row_order)
        OVER (PARTITION BY fecha, producto, cantidad, precio_unitario, cliente_id)
)
SELECT *
FROM ventas ANTI JOIN incoming USING (fecha, producto, cantidad, precio_unitario, cliente_id)
UNION ALL
SELECT v.id, fecha, producto, i.categoria, cantidad, precio_unitario, i.total, cliente_id, i.region,
       i.vendedor, v.created_at,
       CASE WHEN v.categoria = i.categoria AND v.total = i.total AND v.region = i.region
             AND v.vendedor = i.vendedor THEN v.updated_at ELSE clock END
FROM ventas v JOIN incoming i USING (fecha, producto, cantidad, precio_unitario, cliente_id)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM ventas) + row_number() OVER (ORDER BY row_order),
       * EXCLUDE (row_order), clock
FROM incoming ANTI JOIN ventas USING (fecha, producto, cantidad, precio_unitario, cliente_id)

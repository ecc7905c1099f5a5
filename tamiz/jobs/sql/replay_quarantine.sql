WITH repairs AS (
    SELECT raw_data, p.precio_unitario::double AS new_price, p.total AS new_total
    FROM ${repair_rejected_prices} p JOIN ventas_rejected USING (id)
    WHERE repaired
), fixed AS (
    SELECT u.* REPLACE (coalesce(new_price, precio_unitario) AS precio_unitario,
                        if(new_price IS NULL, total, new_total) AS total)
    FROM ${unpack_rejects} u JOIN ventas_rejected USING (id) LEFT JOIN repairs USING (raw_data)
), judged AS (
    SELECT id, fecha::date AS sold_on, producto, cliente_id,
           try_cast(try_cast(cantidad::varchar AS decimal(18,0)) AS int) AS units,
           try_cast(precio_unitario::varchar AS decimal(10,2)) AS price,
           try_cast(total::varchar AS decimal(12,2)) AS amount,
           CASE WHEN NOT readable THEN 'unreadable'
                WHEN (fecha IS NOT NULL AND cantidad > 0 AND precio_unitario > 0 AND producto <> '')
                     IS NOT TRUE THEN 'invalid'
                WHEN units IS NULL OR price IS NULL OR amount IS NULL OR length(producto) > 100
                  OR (length(categoria) <= 50 AND length(region) <= 50) IS NOT TRUE
                  OR length(cliente_id) > 20 OR length(vendedor) > 100 THEN 'over_limit'
           END AS fault
    FROM fixed
), loaded AS (
    SELECT min(j.id) AS id,
           (SELECT coalesce(max(id), 0) FROM ventas) + row_number() OVER (ORDER BY min(j.id))
               AS sale_id
    FROM judged j
    ANTI JOIN ventas v
        ON v.fecha = sold_on AND v.producto = j.producto AND v.cantidad = units
       AND v.precio_unitario = price AND v.cliente_id IS NOT DISTINCT FROM j.cliente_id
    WHERE fault IS NULL
    GROUP BY sold_on, j.producto, units, price, j.cliente_id
)
SELECT id, coalesce(fault, if(sale_id IS NULL, 'duplicate', 'loaded')) AS outcome, sale_id,
       if(sale_id IS NULL, NULL, amount) AS total
FROM judged LEFT JOIN loaded USING (id)

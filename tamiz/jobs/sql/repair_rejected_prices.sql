WITH faulty AS (
    SELECT id, fecha::date AS sold_on, producto, cantidad
    FROM ${unpack_rejects}
    WHERE fecha IS NOT NULL AND producto <> '' AND cantidad > 0
      AND id IN (SELECT min(id) FROM ventas_rejected WHERE rejection_reason = 'precio_invalido'
                 GROUP BY raw_data)
)
SELECT f.id, sold_on AS fecha, f.producto, f.cantidad, v.id AS price_source_id, v.precio_unitario,
       round_even(f.cantidad * v.precio_unitario::double * 100, 0) / 100 AS total,
       v.id IS NOT NULL AS repaired
FROM faulty f
LEFT JOIN ventas v
    ON rtrim(lower(strip_accents(v.producto)), ' ') = rtrim(lower(strip_accents(f.producto)), ' ')
   AND v.fecha <= sold_on AND v.precio_unitario > 0
QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY v.fecha DESC, v.id DESC) = 1

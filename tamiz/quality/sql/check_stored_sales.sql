WITH checked AS (
    SELECT total,
           total <> cantidad::decimal(20,0) * precio_unitario AS total_mismatch,
           cantidad <= 0 AS zero_quantity,
           fecha > DATE '2026-01-15' AS future_date,
           list_has_any([producto, categoria, region], ['', 'nan', 'Nan']) AS placeholder_name,
           coalesce(cliente_id IN ('', 'nan', 'CLI-00000'), true) AS unknown_customer,
           id > min(id) OVER (PARTITION BY fecha, producto, cantidad, precio_unitario, cliente_id)
               AS repeated_sale
    FROM ventas
)
SELECT check_name, count(*) FILTER (fails) AS failing_rows,
       coalesce(sum(total) FILTER (fails), 0)::decimal(22,2) AS total_ventas,
       failing_rows / count(*) AS share
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (total)) INTO NAME check_name VALUE fails)
GROUP BY check_name

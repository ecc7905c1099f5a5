WITH winners AS (
    FROM ${usable_changes}
    QUALIFY row_number() OVER (PARTITION BY venta_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM ventas ANTI JOIN winners ON venta_id = id
UNION ALL
SELECT w.* EXCLUDE (change_id, op, changed_at),
       CASE WHEN v.id IS NULL THEN changed_at ELSE v.created_at END, changed_at
FROM winners w LEFT JOIN ventas v ON v.id = w.venta_id
WHERE op = 'U'

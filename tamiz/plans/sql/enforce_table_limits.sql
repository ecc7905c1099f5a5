SELECT row_order, stored_cantidad AS cantidad, stored_precio AS precio_unitario,
       stored_total AS total, violations
FROM ${judged_feed}
WHERE fate IN ('over_limit', 'loadable')

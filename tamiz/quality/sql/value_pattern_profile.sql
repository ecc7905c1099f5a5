SELECT column_name,
       regexp_replace(regexp_replace(cell, '\pL+', 'a', 'g'), '[0-9]', '9', 'g') AS pattern,
       count(*) AS row_count, min(cell) AS example,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM (UNPIVOT ventas_raw ON fecha, cantidad, precio_unitario, total, cliente_id
      INTO NAME column_name VALUE cell)
GROUP BY column_name, pattern

WITH cells AS (
    SELECT id, field, name, rtrim(lower(strip_accents(name)), ' ') AS member
    FROM (UNPIVOT ventas ON producto, categoria, cliente_id, region, vendedor
          INTO NAME field VALUE name)
    WHERE member NOT IN ('', 'nan')
      AND field || ':' || member NOT IN ('cliente_id:cli-00000', 'vendedor:sin asignar')
), members AS (
    SELECT field, member, min(name) AS shown,
           row_number() OVER (PARTITION BY field ORDER BY min(id)) AS number
    FROM cells
    GROUP BY field, member
), keyed AS (
    SELECT id, map(list(field), list(number)) AS numbers, map(list(field), list(shown)) AS shown
    FROM cells JOIN members USING (field, member)
    GROUP BY id
)
SELECT id, fecha,
       coalesce(numbers['producto'], 0) AS producto_key, shown['producto'] AS producto,
       coalesce(numbers['categoria'], 0) AS categoria_key, shown['categoria'] AS categoria,
       coalesce(numbers['cliente_id'], 0) AS cliente_key, shown['cliente_id'] AS cliente_id,
       coalesce(numbers['region'], 0) AS region_key, shown['region'] AS region,
       coalesce(numbers['vendedor'], 0) AS vendedor_key, shown['vendedor'] AS vendedor,
       cantidad, precio_unitario, total
FROM ventas LEFT JOIN keyed USING (id)

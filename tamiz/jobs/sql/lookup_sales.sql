WITH wanted(lookup, name) AS (
    VALUES ('cliente_id', 'cli-00417'), ('categoria', 'telefonia')
    UNION ALL SELECT 'producto', arg_min(producto, id) FROM ventas
    UNION ALL SELECT 'region', arg_min(region, id) FROM ventas
), cells AS (
    UNPIVOT ventas ON cliente_id, categoria, producto, region INTO NAME lookup VALUE cell
)
SELECT 'fecha' AS lookup, * FROM ventas WHERE fecha BETWEEN '2025-03-10' AND '2025-04-20'
UNION ALL
SELECT lookup, ventas.*
FROM cells JOIN wanted USING (lookup) JOIN ventas USING (id)
WHERE rtrim(lower(strip_accents(cell)), ' ') = rtrim(lower(strip_accents(name)), ' ')

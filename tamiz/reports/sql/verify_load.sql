SELECT *, count(*) OVER () AS table_rows
FROM ventas
ORDER BY id
LIMIT 10

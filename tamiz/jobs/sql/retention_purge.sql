SELECT *
FROM ventas
WHERE fecha >= DATE '2024-01-15'

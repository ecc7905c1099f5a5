SELECT strftime(fecha, '%Y-%m') AS periodo, count(*) AS archived_rows,
       count(*) - count(cliente_id) AS null_customers, min(id) AS min_id, max(id) AS max_id,
       sum(total)::decimal(22,2) AS total_ventas
FROM ventas
WHERE fecha < DATE '2024-01-15'
GROUP BY periodo

WITH sales AS ${named_sales}
SELECT d.region, d.fecha,
       (sum(total) FILTER (s.fecha = d.fecha))::decimal(22,2) AS total_ventas,
       (sum(total) FILTER (s.fecha > d.fecha - 7))::decimal(22,2) AS ventas_7d,
       sum(total)::decimal(22,2) AS ventas_28d, count(DISTINCT cliente_id) AS clientes_28d
FROM (SELECT DISTINCT region, fecha FROM sales) d
JOIN sales s ON s.region = d.region AND s.fecha BETWEEN d.fecha - 27 AND d.fecha
GROUP BY d.region, d.fecha

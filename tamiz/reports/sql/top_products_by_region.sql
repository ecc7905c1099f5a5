SELECT region, year(fecha)::int AS anio,
       row_number() OVER (market ORDER BY sum(total) DESC, producto)::int AS sort_order,
       producto, sum(cantidad)::bigint AS unidades_vendidas,
       sum(total)::decimal(22,2) AS total_ventas,
       sum(total)::double / nullif(sum(sum(total)) OVER market, 0) AS share
FROM ${named_sales}
GROUP BY region, anio, producto
WINDOW market AS (PARTITION BY region, anio)
QUALIFY sort_order <= 10

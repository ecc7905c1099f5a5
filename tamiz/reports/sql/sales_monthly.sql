SELECT year(fecha)::int AS anio, month(fecha)::int AS mes, strftime(fecha, '%Y-%m') AS periodo,
       count(*) AS total_transacciones, sum(total)::decimal(22,2) AS total_ventas,
       (sign(sum(total)) * (((abs(sum(total)) * 100)::hugeint * 20000 + count(*)) // (2 * count(*)))
        * 0.000001)::decimal(16,6) AS ticket_promedio,
       row_number() OVER (ORDER BY periodo DESC)::int AS sort_order
FROM ventas
GROUP BY anio, mes, periodo

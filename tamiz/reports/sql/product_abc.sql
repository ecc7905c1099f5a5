SELECT producto, sum(total)::decimal(22,2) AS total_ventas, row_number() OVER ranking AS sort_order,
       (sum(sum(total)) OVER ranking)::decimal(22,2) AS cumulative_ventas,
       CASE WHEN cumulative_ventas - total_ventas < 0.80 * sum(sum(total)) OVER () THEN 'A'
            WHEN cumulative_ventas - total_ventas < 0.95 * sum(sum(total)) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM ${named_sales}
GROUP BY producto
WINDOW ranking AS (ORDER BY sum(total) DESC, producto)

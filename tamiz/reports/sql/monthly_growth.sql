WITH months AS (
    SELECT categoria, periodo, min(fecha) AS some_day, sum(total)::decimal(22,2) AS revenue
    FROM ${named_sales}
    GROUP BY categoria, periodo
)
SELECT c.categoria, c.periodo, c.revenue AS total_ventas,
       coalesce(m.revenue, 0) AS previous_month, coalesce(y.revenue, 0) AS previous_year,
       (c.revenue - m.revenue)::double / nullif(m.revenue, 0) AS month_growth,
       (c.revenue - y.revenue)::double / nullif(y.revenue, 0) AS year_growth,
       (sum(c.revenue) OVER (PARTITION BY c.categoria, year(c.some_day) ORDER BY c.periodo))
           ::decimal(22,2) AS year_to_date
FROM months c
LEFT JOIN months m ON m.categoria = c.categoria AND datediff('month', m.some_day, c.some_day) = 1
LEFT JOIN months y ON y.categoria = c.categoria AND datediff('month', y.some_day, c.some_day) = 12

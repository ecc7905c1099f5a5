WITH sales AS (
    SELECT cliente_id, total, min(fecha) OVER (PARTITION BY cliente_id) AS first_day,
           strftime(first_day, '%Y-%m') AS cohort,
           datediff('month', first_day, fecha)::int AS months_since
    FROM ${named_sales}
    WHERE has_customer
)
SELECT cohort, months_since, count(DISTINCT cliente_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention, sum(total)::decimal(22,2) AS total_ventas
FROM sales
JOIN (SELECT cohort, count(DISTINCT cliente_id) AS cohort_size FROM sales GROUP BY cohort)
    USING (cohort)
GROUP BY cohort, months_since, cohort_size

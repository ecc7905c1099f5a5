SELECT cliente_id, (DATE '2026-01-15' - max(fecha))::int AS recency_days,
       count(DISTINCT fecha) AS frequency, sum(total)::decimal(22,2) AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::int AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::int AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::int AS m_score
FROM ${named_sales}
WHERE has_customer AND fecha <= DATE '2026-01-15'
GROUP BY cliente_id

WITH ranks AS (
    SELECT periodo, min(fecha) AS some_day, vendedor, count(*) AS total_transacciones,
           sum(total)::decimal(22,2) AS total_ventas,
           rank() OVER (PARTITION BY periodo ORDER BY sum(total) DESC)::int AS seller_rank
    FROM ${named_sales}
    WHERE rtrim(lower(strip_accents(vendedor)), ' ') NOT IN ('', 'sin asignar')
    GROUP BY periodo, vendedor
)
SELECT r.* EXCLUDE (some_day), p.seller_rank AS previous_rank
FROM ranks r
LEFT JOIN ranks p ON p.vendedor = r.vendedor AND datediff('month', p.some_day, r.some_day) = 1

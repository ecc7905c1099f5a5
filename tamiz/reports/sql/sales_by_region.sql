SELECT min(region) AS region, count(*) AS total_transacciones,
       sum(cantidad)::bigint AS unidades_vendidas, sum(total)::decimal(22,2) AS total_ventas,
       (sign(sum(total)) * (((abs(sum(total)) * 100)::hugeint * 20000 + count(*)) // (2 * count(*)))
        * 0.000001)::decimal(16,6) AS ticket_promedio,
       count(DISTINCT rtrim(lower(strip_accents(cliente_id)), ' ')) AS clientes_unicos,
       row_number() OVER (ORDER BY sum(total) DESC, min(region))::int AS sort_order
FROM ventas
GROUP BY rtrim(lower(strip_accents(ventas.region)), ' ')

SELECT grouping(s.categoria, s.region, s.periodo)::int AS rollup_level,
       coalesce(s.categoria, 'ALL') AS categoria, coalesce(s.region, 'ALL') AS region,
       coalesce(s.periodo, 'ALL') AS periodo, count(*) AS total_transacciones,
       sum(cantidad)::bigint AS unidades_vendidas, sum(total)::decimal(22,2) AS total_ventas,
       count(DISTINCT cliente_id) AS clientes_unicos
FROM ${named_sales} s
GROUP BY CUBE (s.categoria, s.region, s.periodo)
HAVING count(*) > 0

SELECT strftime(fecha, '%Y-%m') AS periodo, reloaded, count(*) AS total_transacciones,
       sum(cantidad)::bigint AS unidades_vendidas, sum(total)::decimal(22,2) AS total_ventas
FROM (SELECT fecha, cantidad, total, false AS reloaded FROM ventas
      UNION ALL SELECT fecha, cantidad, total, true FROM ${loadable_sales})
WHERE reloaded = (fecha BETWEEN DATE '2025-07-01' AND DATE '2025-09-30')
GROUP BY periodo, reloaded

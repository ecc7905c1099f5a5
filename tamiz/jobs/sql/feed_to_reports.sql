WITH ventas AS ${loadable_sales}
SELECT report, label, total_transacciones, unidades_vendidas, total_ventas, ticket_promedio,
       clientes_unicos, sort_order
FROM (
    SELECT 'categoria' AS report, categoria AS label, * FROM ${sales_by_category}
    UNION ALL BY NAME SELECT 'region' AS report, region AS label, * FROM ${sales_by_region}
    UNION ALL BY NAME SELECT 'mes' AS report, periodo AS label, * FROM ${sales_monthly}
)

WITH stored AS (SELECT * EXCLUDE (id, created_at, updated_at) FROM ventas),
incoming AS (SELECT * EXCLUDE (row_order) FROM ${loadable_sales}),
parts AS (
    SELECT 'unchanged' AS part, * FROM (FROM stored INTERSECT ALL FROM incoming)
    UNION ALL SELECT 'added', * FROM (FROM incoming EXCEPT ALL FROM stored)
    UNION ALL SELECT 'removed', * FROM (FROM stored EXCEPT ALL FROM incoming)
)
SELECT strftime(fecha, '%Y-%m') AS periodo,
       count(*) FILTER (part <> 'added') AS stored_rows,
       count(*) FILTER (part <> 'removed') AS incoming_rows,
       count(*) FILTER (part = 'unchanged') AS unchanged,
       count(*) FILTER (part = 'added') AS added,
       count(*) FILTER (part = 'removed') AS removed,
       sum(CASE part WHEN 'added' THEN total WHEN 'removed' THEN -total ELSE 0 END)::decimal(22,2)
           AS revenue_change
FROM parts
GROUP BY periodo

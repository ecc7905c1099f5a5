WITH changed AS ${apply_sale_changes}
SELECT * EXCLUDE (sort_order)
FROM (WITH ventas AS (FROM changed) FROM ${sales_by_category})

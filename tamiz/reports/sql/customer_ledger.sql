SELECT id, cliente_id, fecha, row_number() OVER account AS purchase_no,
       (sum(total) OVER account)::decimal(22,2) AS running_total,
       (fecha - lag(fecha) OVER account)::int AS days_since_previous
FROM ${named_sales}
WHERE has_customer
WINDOW account AS (PARTITION BY cliente_id ORDER BY fecha, id)

WITH RECURSIVE sales AS (FROM ${named_sales} WHERE has_customer),
links AS (
    SELECT a.id, b.id AS other
    FROM sales a
    JOIN sales b USING (cliente_id, producto)
    WHERE abs(a.fecha - b.fecha) <= 1
      AND (a.fecha <> b.fecha)::int + (a.cantidad <> b.cantidad)::int
          + (a.precio_unitario <> b.precio_unitario)::int <= 1
),
reachable AS (
    SELECT id, other FROM links
    UNION
    SELECT r.id, l.other FROM reachable r JOIN links l ON l.id = r.other
)
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY id
HAVING count(*) > 1

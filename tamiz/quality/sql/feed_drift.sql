WITH sides AS (
    SELECT 1 AS feed, fecha, producto, categoria, region, vendedor FROM ${clean_sales}
    UNION ALL SELECT 0, fecha, producto, categoria, region, vendedor FROM ventas
),
mixes AS (
    SELECT strftime(fecha, '%Y-%m') AS periodo, column_name,
           sum(feed) AS in_feed, sum(1 - feed) AS in_store,
           (sum(sum(feed)) OVER mix)::bigint AS feed_rows,
           (sum(sum(1 - feed)) OVER mix)::bigint AS stored_rows
    FROM sides
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (producto, categoria, region, vendedor))
    GROUP BY periodo, column_name, rtrim(lower(strip_accents(cell)), ' ')
    WINDOW mix AS (PARTITION BY periodo, column_name)
)
SELECT periodo, column_name, feed_rows, stored_rows,
       sum(abs(in_feed / feed_rows - in_store / stored_rows)) / 2 AS distance,
       count(*) FILTER (in_store = 0) AS new_values
FROM mixes
WHERE feed_rows > 0 AND stored_rows > 0
GROUP BY ALL

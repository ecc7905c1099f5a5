SELECT row_number() OVER (ORDER BY row_order) AS id, * EXCLUDE (row_order),
       TIMESTAMPTZ '2026-01-15 00:00:00+00' AS created_at, created_at AS updated_at
FROM ${loadable_sales}

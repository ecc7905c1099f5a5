WITH as_read AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (row_order, received_at))) AS '\0'
             FROM ${unmarked_feed})
    ON COLUMNS(*) INTO NAME column_name VALUE nulls_as_read
),
after_parsing AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0'
             FROM (SELECT *, fecha_hora AS fecha FROM ${parsed_feed}))
    ON COLUMNS(*) INTO NAME column_name VALUE nulls_after_parsing
)
SELECT coalesce(r.column_name, 'ALL') AS column_name, sum(r.nulls_as_read)::bigint AS nulls_as_read,
       sum(p.nulls_after_parsing)::bigint AS nulls_after_parsing,
       sum(p.nulls_after_parsing) > 0 AS has_nulls
FROM as_read r
JOIN after_parsing p ON p.column_name = r.column_name
GROUP BY ROLLUP (r.column_name)

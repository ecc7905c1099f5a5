WITH records AS ${judged_feed}
SELECT d.row_order, d.kept_row_order,
       concat_ws(', ',
           CASE WHEN d.categoria IS DISTINCT FROM k.categoria THEN 'categoria' END,
           CASE WHEN d.region IS DISTINCT FROM k.region THEN 'region' END,
           CASE WHEN d.vendedor IS DISTINCT FROM k.vendedor THEN 'vendedor' END
       ) AS differing_fields,
       (make_timestamp(epoch_us(d.received_at))::date
        - make_timestamp(epoch_us(k.received_at))::date)::int AS days_after
FROM records d
JOIN records k ON k.row_order = d.kept_row_order
WHERE d.fate = 'duplicate'

-- Every raw record with its text cleaned and its dates and numbers parsed, before defaults.
WITH received AS ${unmarked_feed},
trimmed AS (
    SELECT row_order,
           regexp_replace(COLUMNS(* EXCLUDE (row_order, received_at)),
               '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS '\0'
    FROM received
),
texts AS (
    SELECT * REPLACE (CASE WHEN region = '' THEN '' ELSE array_to_string(
        [upper(left(run, 1)) || lower(substr(run, 2))
         FOR run IN regexp_extract_all(region, '\pL+|\PL+')], '') END AS region)
    FROM trimmed
),
date_parts AS (
    SELECT row_order, fecha,
           unnest(regexp_extract(fecha,
               '^(\d{4}[-/]\d\d?[-/]\d\d?|\d\d?[-/]\d\d?[-/]\d{4})'
               || '(?:[ T](\d\d?):(\d\d?)(?::(\d\d?)(?:\.(\d{1,6}))?)?)?$',
               ['day_text', 'h', 'm', 's', 'fraction']))
    FROM trimmed
),
dates AS (
    SELECT row_order,
           CASE WHEN regexp_full_match(fecha, '\d{8}') THEN try_strptime(fecha, '%Y%m%d')
                ELSE try_strptime(day_text,
                    ['%Y-%m-%d', '%Y/%m/%d', '%m/%d/%Y', '%d/%m/%Y', '%m-%d-%Y', '%d-%m-%Y'])
           END AS midnight,
           ('0' || h)::bigint AS hours, ('0' || m)::int AS minutes, ('0' || s)::int AS seconds,
           CASE WHEN midnight BETWEEN '1677-09-22' AND '2262-04-11'
                 AND hours < 24 AND minutes < 60 AND seconds < 60
                THEN midnight + to_microseconds(((hours * 60 + minutes) * 60 + seconds) * 1000000
                                                + rpad(fraction, 6, '0')::bigint)
           END AS fecha_hora
    FROM date_parts
),
numbers AS (
    SELECT row_order,
           try_cast(regexp_extract(COLUMNS(['cantidad', 'precio_unitario', 'total']),
               '(?i)^[ \t-\r]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity))[ \t-\r]*$', 1)
               AS double) AS '\0'
    FROM received
)
SELECT row_order, r.received_at, d.fecha_hora,
       t.producto, t.categoria, t.cliente_id, t.region, t.vendedor,
       abs(n.cantidad) AS cantidad, n.precio_unitario, n.total AS stated_total,
       abs(n.cantidad) * n.precio_unitario * 100 AS cents,
       CASE WHEN isinf(cents) THEN cents WHEN isfinite(cents) THEN round_even(cents, 0) / 100 END
           AS total,
       coalesce(n.cantidad < 0, false) AS was_negative,
       CASE WHEN r.fecha IS NULL THEN 'missing' WHEN d.fecha_hora IS NULL THEN 'failed'
            ELSE 'parsed' END AS outcome,
       (t.producto IS DISTINCT FROM r.producto)::int + (t.region IS DISTINCT FROM r.region)::int
           + (t.categoria IS DISTINCT FROM r.categoria)::int
           + (t.cliente_id IS DISTINCT FROM r.cliente_id)::int
           + (t.vendedor IS DISTINCT FROM r.vendedor)::int AS cells_changed
FROM received r
JOIN texts t USING (row_order)
JOIN dates d USING (row_order)
JOIN numbers n USING (row_order)

SELECT row_order, p.region, fecha_hora::date AS month_first,
       make_date(year(fecha_hora), day(fecha_hora), month(fecha_hora)) AS day_first,
       CASE WHEN abs(day_first - arrival) < abs(month_first - arrival) THEN day_first
            ELSE month_first END AS likely_date,
       likely_date = day_first AS misread
FROM ${parsed_feed} p
JOIN (SELECT row_order, fecha, make_timestamp(epoch_us(received_at))::date AS arrival
      FROM ventas_raw) USING (row_order)
WHERE regexp_matches(fecha, '^\D*\d\d?[-/]')
  AND day(fecha_hora) <= 12 AND day(fecha_hora) <> month(fecha_hora)

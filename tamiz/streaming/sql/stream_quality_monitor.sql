SELECT time_bucket(INTERVAL 6 HOUR, make_timestamp(epoch_us(received_at))) - to_hours(back)
           AS window_start,
       count(*) AS records, count(*) FILTER (rejection_reason <> '') AS invalid,
       count(*) FILTER (contains(rejection_reason, 'fecha_nula')) AS fecha_nula,
       count(*) FILTER (contains(rejection_reason, 'cantidad_invalida')) AS cantidad_invalida,
       count(*) FILTER (contains(rejection_reason, 'precio_invalido')) AS precio_invalido,
       count(*) FILTER (contains(rejection_reason, 'producto_vacio')) AS producto_vacio,
       records >= 10 AND 5 * invalid > records AS alert
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM ${judged_feed})
GROUP BY window_start

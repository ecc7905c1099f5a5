SELECT row_order, fecha_hora, fecha_hora::date AS fecha, outcome
FROM ${parsed_feed}

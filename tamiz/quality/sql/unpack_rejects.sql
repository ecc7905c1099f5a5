WITH payloads AS (
    SELECT id, CASE WHEN json_type(try_cast(raw_data AS json)) = 'OBJECT' THEN raw_data END AS doc,
           try_cast(doc ->> '$.fecha' AS bigint) AS millis
    FROM ventas_rejected
)
SELECT id, doc IS NOT NULL AS readable,
       CASE WHEN json_type(doc, '$.fecha') IN ('BIGINT', 'UBIGINT')
             AND millis >= epoch_ms(DATE '1677-01-01') AND millis < epoch_ms(DATE '2263-01-01')
            THEN make_timestamp(millis * 1000) END AS fecha,
       CASE WHEN json_type(doc, '$.producto') = 'VARCHAR'
            THEN doc ->> '$.producto' END AS producto,
       CASE WHEN json_type(doc, '$.categoria') = 'VARCHAR'
            THEN doc ->> '$.categoria' END AS categoria,
       CASE WHEN json_type(doc, '$.cantidad') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.cantidad')::double END AS cantidad,
       CASE WHEN json_type(doc, '$.precio_unitario') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.precio_unitario')::double END AS precio_unitario,
       CASE WHEN json_type(doc, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.total')::double END AS total,
       CASE WHEN json_type(doc, '$.cliente_id') = 'VARCHAR'
            THEN doc ->> '$.cliente_id' END AS cliente_id,
       CASE WHEN json_type(doc, '$.region') = 'VARCHAR'
            THEN doc ->> '$.region' END AS region,
       CASE WHEN json_type(doc, '$.vendedor') = 'VARCHAR'
            THEN doc ->> '$.vendedor' END AS vendedor,
       len([name FOR name IN list_distinct(json_keys(doc)) IF name NOT IN (
           'fecha', 'producto', 'categoria', 'cantidad', 'precio_unitario', 'total', 'cliente_id',
           'region', 'vendedor')])::int AS extra_keys
FROM payloads

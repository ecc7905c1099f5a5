WITH coded AS (
    SELECT coalesce(strftime(make_timestamp(epoch_us(rejected_at)), '%Y-%m'), 'unknown') AS periodo,
           count(*) OVER (PARTITION BY periodo) AS all_rejects, execution_id,
           list_distinct([trim(piece, ' ') FOR piece IN string_split(rejection_reason, ',')
                          IF trim(piece, ' ') <> '']) AS codes
    FROM ventas_rejected
)
SELECT periodo, reason, count(*) AS rejects, count(*) FILTER (len(codes) = 1) AS sole_reason,
       count(DISTINCT execution_id) AS runs, count(*) / all_rejects AS share
FROM (SELECT *, unnest(codes) AS reason FROM coded)
GROUP BY periodo, reason, all_rejects

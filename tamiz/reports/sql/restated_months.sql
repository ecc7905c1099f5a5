WITH versions AS (
    SELECT *, TIMESTAMPTZ '2026-01-08 00:00:00+00' AS moment,
           (valid_from > moment OR valid_to <= moment) IS NOT TRUE AS reported
    FROM ${sale_version_history}
)
SELECT strftime(fecha, '%Y-%m') AS periodo, count(*) FILTER (reported) AS reported_sales,
       count(*) FILTER (is_current) AS current_sales,
       coalesce(sum(total) FILTER (reported), 0)::decimal(22,2) AS reported_total,
       coalesce(sum(total) FILTER (is_current), 0)::decimal(22,2) AS current_total,
       (current_total - reported_total)::decimal(22,2) AS restatement
FROM versions
WHERE reported OR is_current
GROUP BY periodo

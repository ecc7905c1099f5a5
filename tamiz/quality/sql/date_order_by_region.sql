WITH dates AS (
    SELECT p.region, regexp_extract_all(r.fecha, '\d+')::bigint[] AS parts
    FROM ${parsed_feed} p
    JOIN ventas_raw r USING (row_order)
    WHERE outcome = 'parsed'
)
SELECT min(region) AS region, count(*) FILTER (parts[1] > 12) AS day_first_dates,
       count(*) FILTER (parts[2] > 12) AS month_first_dates,
       count(*) FILTER (parts[1] <= 12 AND parts[2] <= 12 AND parts[1] <> parts[2])
           AS ambiguous_dates,
       day_first_dates / nullif(day_first_dates + month_first_dates, 0) AS day_first_share,
       CASE WHEN day_first_dates + month_first_dates < 20 THEN 'unknown'
            WHEN day_first_dates >= 19 * month_first_dates THEN 'day_first'
            WHEN month_first_dates >= 19 * day_first_dates THEN 'month_first'
            ELSE 'mixed' END AS convention
FROM dates
WHERE parts[1] <= 31
GROUP BY rtrim(lower(strip_accents(dates.region)), ' ')

SELECT fecha, count(*) FILTER (NOT late) AS on_time_sales,
       coalesce(sum(stored_total) FILTER (NOT late), 0)::decimal(22,2) AS on_time_total,
       count(*) FILTER (late) AS late_sales,
       coalesce(sum(stored_total) FILTER (late), 0)::decimal(22,2) AS late_total
FROM (SELECT *, make_timestamp(epoch_us(received_at))::date - fecha > 7 AS late FROM ${judged_feed})
WHERE fate = 'loadable'
GROUP BY fecha

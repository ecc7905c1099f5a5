SELECT make_timestamp(epoch_us(received_at))::date AS received_on, count(*) AS records,
       count(*) FILTER (fate = 'duplicate') AS duplicates,
       count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'over_limit') AS over_limit,
       count(*) FILTER (fate = 'loadable') AS loadable,
       100 * rejected / records AS rejection_rate, 5 * rejected > records AS held,
       CASE WHEN held THEN 0 ELSE loadable END AS published
FROM ${judged_feed}
GROUP BY received_on

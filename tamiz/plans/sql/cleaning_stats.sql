SELECT count(*) AS original_count,
       coalesce(sum(cells_changed), 0)::bigint AS strings_cleaned,
       count(*) FILTER (outcome = 'failed') AS dates_fixed,
       count(*) FILTER (was_negative) AS negatives_fixed,
       (SELECT nulls_after_parsing FROM ${null_profile} WHERE column_name = 'ALL') AS nulls_fixed,
       count(*) FILTER (fate = 'duplicate') AS duplicates_removed,
       count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate IN ('over_limit', 'loadable')) AS records_out,
       100 * rejected / nullif(original_count, 0) AS rejection_rate
FROM ${judged_feed}

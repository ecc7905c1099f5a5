SELECT row_order, vendedor,
       CASE WHEN isfinite(j.stated_total) THEN j.stated_total END AS stated_total, total,
       CASE WHEN isfinite(j.stated_total) IS NOT TRUE THEN 'missing'
            WHEN j.stated_total > total THEN 'overstated' ELSE 'understated' END AS finding
FROM ${judged_feed} j
WHERE fate IN ('over_limit', 'loadable') AND isfinite(total)
  AND (abs(j.stated_total - total) <= 0.005::double) IS NOT TRUE

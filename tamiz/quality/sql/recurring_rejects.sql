SELECT min(id) AS first_id, count(DISTINCT execution_id) AS runs, count(*) AS copies,
       min(rejected_at) AS first_rejected_at, max(rejected_at) AS last_rejected_at,
       arg_max(rejection_reason, id) AS rejection_reason
FROM ventas_rejected
GROUP BY raw_data
HAVING runs > 1

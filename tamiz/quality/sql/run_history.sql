WITH marked AS (
    SELECT *,
           CASE WHEN id = max(id) OVER (PARTITION BY execution_id, stage) THEN status END AS ending
    FROM etl_log
),
runs AS (
    SELECT execution_id,
           CASE WHEN bool_or(stage = 'LOAD' AND ending = 'COMPLETED') THEN 'COMPLETED'
                WHEN bool_or(ending = 'FAILED') THEN 'FAILED' ELSE 'UNFINISHED' END AS verdict,
           max(records_processed) FILTER (stage = 'EXTRACT' AND ending = 'COMPLETED')
               AS records_read,
           max(records_processed) FILTER (stage = 'LOAD' AND ending = 'COMPLETED')
               AS records_loaded,
           sum(records_rejected) FILTER (ending = 'COMPLETED') AS logged,
           min(started_at) AS started_at, max(completed_at) AS completed_at
    FROM marked
    GROUP BY execution_id
)
SELECT execution_id, coalesce(verdict, 'UNLOGGED') AS outcome, records_read, records_loaded,
       coalesce(logged, 0)::bigint AS logged_rejects, coalesce(kept, 0) AS stored_rejects,
       logged_rejects = stored_rejects AS rejects_agree, started_at, completed_at
FROM runs
FULL JOIN (SELECT execution_id, count(*) AS kept FROM ventas_rejected GROUP BY ALL)
    USING (execution_id)

-- Counted deals per month, credited to the team the agent belonged to at the time. DuckDB dialect.
WITH credited AS (
    SELECT d.month, d.rieltor_id, a.*,
           CASE WHEN a.employee_id IS NULL THEN 'unknown' WHEN d.month < a.valid_from THEN 'early' WHEN d.month > a.valid_to THEN 'former' ELSE 'held' END AS how
    FROM {deal_fact} d LEFT JOIN {agent_assignment_history} a ON a.employee_id = d.rieltor_id
    WHERE d.counted AND d.month BETWEEN DATE '{first}' AND DATE '{last}'
    QUALIFY row_number() OVER (
        PARTITION BY d.feed, d.id
        ORDER BY CASE how WHEN 'held' THEN 0 WHEN 'former' THEN 1 ELSE 2 END, CASE how WHEN 'former' THEN valid_to END DESC,
                 CASE how WHEN 'early' THEN valid_from END, valid_from DESC, a.hrm_id NULLS LAST, a.hsd_id NULLS LAST, a.msd_id NULLS LAST) = 1
)
SELECT month, hrm_id, hsd_id, msd_id, count(*) AS deals, count(*) FILTER (WHERE how = 'former') AS former_deals,
       count(*) FILTER (WHERE how = 'early') AS early_deals, count(*) FILTER (WHERE how = 'unknown') AS unknown_deals,
       count(DISTINCT rieltor_id) AS agents
FROM credited GROUP BY ALL

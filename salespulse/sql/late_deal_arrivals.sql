-- Rows loaded after their month's grace period. DuckDB dialect.
SELECT 'local' AS feed, CAST(date_trunc('month', date_deal_findep) AS DATE) AS deal_month, count(*) AS late_rows,
       count(DISTINCT rieltor_id) AS late_agents, max(loaded_at) AS last_loaded_at
FROM deals
WHERE date_deal_findep IS NOT NULL AND loaded_at >= CAST(date_trunc('month', date_deal_findep) + INTERVAL 1 MONTH + INTERVAL 3 DAY AS TIMESTAMP)
GROUP BY 1, 2
UNION ALL
SELECT 'interregional' AS feed, CAST(date_trunc('month', date_close_month) AS DATE) AS deal_month, count(*) AS late_rows,
       count(DISTINCT rieltor_id) AS late_agents, max(loaded_at) AS last_loaded_at
FROM interregional
WHERE date_close_month IS NOT NULL AND loaded_at >= CAST(date_trunc('month', date_close_month) + INTERVAL 1 MONTH + INTERVAL 3 DAY AS TIMESTAMP)
GROUP BY 1, 2

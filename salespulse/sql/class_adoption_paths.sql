-- Orders in which agents take up property classes. DuckDB dialect.
WITH RECURSIVE starts AS (
    SELECT rieltor_id, property_class, min(month) AS month FROM {deal_fact}
    WHERE counted AND rieltor_id IS NOT NULL AND month BETWEEN DATE '{first}' AND DATE '{last}' GROUP BY ALL
),
followed AS (
    SELECT rieltor_id, property_class AS path, month AS began, month AS latest FROM starts
    UNION ALL
    SELECT f.rieltor_id, f.path || ' > ' || s.property_class, f.began, s.month
    FROM followed f JOIN starts s ON s.rieltor_id = f.rieltor_id AND s.month > f.latest
)
SELECT path, count(*) AS agents, count(*) / (SELECT count(DISTINCT rieltor_id) FROM starts) AS share,
       avg(date_diff('month', began, latest)) AS mean_months
FROM followed GROUP BY path

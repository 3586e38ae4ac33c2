-- Deal ids delivered more than once. DuckDB dialect.
WITH copies AS (SELECT deal_id, rieltor_id, city_name, object_class, employee_group_0, deal_type_sell_buyer, scripts_indicator, date_deal_findep, loaded_at, count(*) AS n FROM deals GROUP BY ALL)
SELECT deal_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM copies GROUP BY deal_id HAVING sum(n) > 1

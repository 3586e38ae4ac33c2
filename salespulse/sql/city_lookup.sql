-- The month's local deals with their city's attributes. DuckDB dialect.
SELECT d.deal_id, d.rieltor_id, d.city_name, d.object_class, d.employee_group_0, d.deal_type_sell_buyer,
       d.scripts_indicator, d.date_deal_findep, d.loaded_at, c.country_name, c.region_name, c.is_foreign
FROM (SELECT * FROM deals WHERE date_deal_findep >= CAST(DATE '{month}' AS TIMESTAMP) AND date_deal_findep < CAST(DATE '{month}' + INTERVAL 1 MONTH AS TIMESTAMP)) d
LEFT JOIN cities c ON c.city_name = d.city_name

-- Local deal rows dated in the month (half-open range). DuckDB dialect.
SELECT deal_id, rieltor_id, city_name, object_class, employee_group_0, deal_type_sell_buyer, scripts_indicator, date_deal_findep, loaded_at FROM deals WHERE date_deal_findep >= CAST(DATE '{month}' AS TIMESTAMP) AND date_deal_findep < CAST(DATE '{month}' + INTERVAL 1 MONTH AS TIMESTAMP)

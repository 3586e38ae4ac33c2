-- The stored local deals equal the delivery. DuckDB dialect.
SELECT deal_id, rieltor_id, city_name, object_class, employee_group_0, deal_type_sell_buyer, scripts_indicator, date_deal_findep, loaded_at FROM deals

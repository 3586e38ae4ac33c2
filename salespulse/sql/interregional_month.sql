-- Interregional commissions closed in the month. DuckDB dialect.
SELECT commission_id, rieltor_id, city_name, object_class, employee_group_0, scripts_indicator, date_close_month, kosmos, deal_status, deal_sub_type, mortgage_ticket_type, revenue_type, loaded_at FROM interregional WHERE date_close_month >= CAST(DATE '{month}' AS TIMESTAMP) AND date_close_month < CAST(DATE '{month}' + INTERVAL 1 MONTH AS TIMESTAMP)

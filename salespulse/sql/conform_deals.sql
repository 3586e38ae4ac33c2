-- The raw deal feed under reporting names. DuckDB dialect.
SELECT deal_id, rieltor_id, date_deal_fin AS date_deal_findep, date_deal_fin AS date_close_month,
       status_deal AS deal_status, city_name, object_class, podtip AS deal_sub_type,
       status_priority AS employee_status_priority, uchit AS msd_rieltor_result, department_name,
       type_position AS employee_type, group_0_day_deal AS employee_group_0, type_ticket AS mortgage_ticket_type,
       coalesce(type_platezh, deal_or_service) AS revenue_type, loaded_at
FROM raw_deals

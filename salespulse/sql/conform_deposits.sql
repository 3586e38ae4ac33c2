-- The raw deposit feed under reporting names. DuckDB dialect.
SELECT deposit_id, rieltor_id, date_deposit, work_status AS employee_work_status, status_deposit AS deposit_status,
       user_status AS employee_status, uchit AS employee_work_type, group_o AS employee_group_0,
       status_priority AS employee_status_priority, department AS department_name, city_name, loaded_at
FROM raw_deposits

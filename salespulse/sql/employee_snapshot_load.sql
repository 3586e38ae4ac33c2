-- The stored snapshots equal the delivery. DuckDB dialect.
SELECT period, employee_id, employee_name, city_name, hrm_id, hrm_name, hsd_id, hsd_name, msd_id, msd_name, date_employment, experience_month, employee_type, employee_work_type, department_name, employee_status_priority, employee_group_0, employee_work_status, employee_status FROM employees

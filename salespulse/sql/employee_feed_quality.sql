-- Failing snapshot rows per period and check. DuckDB dialect.
WITH priority_rows AS (
    SELECT employee_id, period, count(*) AS n FROM employees WHERE employee_status_priority GROUP BY 1, 2
),
tagged AS (
    SELECT e.*, coalesce(p.n, 0) AS n FROM employees e
    LEFT JOIN priority_rows p ON p.employee_id = e.employee_id AND p.period = e.period
),
copies AS (SELECT period, employee_id, employee_name, city_name, hrm_id, hrm_name, hsd_id, hsd_name, msd_id, msd_name, date_employment, experience_month, employee_type, employee_work_type, department_name, employee_status_priority, employee_group_0, employee_work_status, employee_status, count(*) AS n FROM employees GROUP BY ALL),
checks AS (
    SELECT period, 'priority_null' AS "check", count(*) AS rows FROM tagged WHERE employee_status_priority IS NULL GROUP BY 1
    UNION ALL SELECT period, 'department_unknown', count(*) FROM tagged
              WHERE department_name IS NULL OR department_name NOT IN ('Отдел новостроек', 'Отдел продаж', 'Департамент межрегиональных сделок', 'Департамент новостроек', 'Департамент продаж', 'Отдел загородной недвижимости', 'Отдел коммерческой недвижимости', 'Отдел межрегиональных и международных сделок', 'Департамент коммерческой недвижимости') GROUP BY 1
    UNION ALL SELECT period, 'hire_date_null', count(*) FROM tagged WHERE date_employment IS NULL GROUP BY 1
    UNION ALL SELECT period, 'hired_after_period', count(*) FROM tagged WHERE date_employment > last_day(period) GROUP BY 1
    UNION ALL SELECT period, 'experience_null', count(*) FROM tagged WHERE experience_month IS NULL GROUP BY 1
    UNION ALL SELECT period, 'duplicate_row', sum(n - 1) FROM copies WHERE n > 1 GROUP BY 1
    UNION ALL SELECT period, 'several_priority_rows', count(*) FROM tagged WHERE employee_status_priority AND n > 1 GROUP BY 1
)
SELECT period, "check", CAST(rows AS BIGINT) AS rows FROM checks

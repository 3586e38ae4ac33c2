-- Active agents of the headcount roster of the month. DuckDB dialect.
WITH active AS (
    SELECT CAST(period AS TIMESTAMP) AS date_slice, period, city_name, hsd_name, msd_name, employee_name AS rieltor_name,
           employee_id AS rieltor_id, date_employment, experience_month AS experience_metric,
           CAST(12 * (year(period) - year(date_employment)) + month(period) - month(date_employment) + CASE WHEN day(date_employment) <= 10 THEN 1 ELSE 0 END AS INTEGER) AS old_experience_month
    FROM employees
    WHERE period = DATE '{month}'
      AND employee_type = 'Специалист отдела продаж'
      AND employee_work_type = 'Риэлтор'
      AND employee_status_priority
      AND employee_group_0 = false
      AND employee_work_status IN ('В ежегодном отпуске', 'В работе', 'Приостановить прием заявок')
      AND department_name IN ('Департамент межрегиональных сделок', 'Департамент новостроек', 'Департамент коммерческой недвижимости', 'Департамент продаж', 'Отдел загородной недвижимости', 'Отдел коммерческой недвижимости', 'Отдел новостроек', 'Отдел продаж')
)
SELECT date_slice, city_name, hsd_name, msd_name, rieltor_name, rieltor_id, date_employment, experience_metric,
       old_experience_month
FROM active

-- Headcount report per city and HR tenure bucket. DuckDB dialect.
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
),
bucketed AS (SELECT city_name, rieltor_id, CASE WHEN experience_metric BETWEEN 0 AND 3 THEN '0_3' WHEN experience_metric BETWEEN 4 AND 6 THEN '3_6' WHEN experience_metric >= 7 THEN '6_plus' END AS experience FROM active)
SELECT city_name, CAST(nullif(count_if(bucket = '0_3'), 0) AS BIGINT) AS experience_0_3, CAST(nullif(count_if(bucket = '3_6'), 0) AS BIGINT) AS experience_3_6, CAST(nullif(count_if(bucket = '6_plus'), 0) AS BIGINT) AS experience_6_plus, CAST(count_if(bucket = '0_3') + count_if(bucket = '3_6') + count_if(bucket = '6_plus') AS BIGINT) AS sum, DATE '{month}' AS date_slice
FROM (SELECT DISTINCT city_name, experience AS bucket, rieltor_id FROM bucketed WHERE experience IN ('0_3', '3_6', '6_plus'))
GROUP BY city_name

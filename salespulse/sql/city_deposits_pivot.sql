-- Deposits report per roster city and HR tenure bucket. DuckDB dialect.
WITH roster_base AS (
    SELECT period AS date_slice, city_name, hrm_id, hrm_name, hsd_id, hsd_name, msd_id, msd_name,
           employee_id AS rieltor_id, employee_name AS rieltor_name, date_employment,
           experience_month AS experience_ten_days,
           CAST(12 * (year(period) - year(date_employment)) + month(period) - month(date_employment) + CASE WHEN day(date_employment) <= 10 THEN 1 ELSE 0 END AS INTEGER) AS old_experience_ten_days
    FROM employees
    WHERE period = DATE '{month}'
      AND employee_type = 'Специалист отдела продаж'
      AND employee_work_type = 'Риэлтор'
      AND employee_status_priority
      AND department_name IN ('Отдел новостроек', 'Отдел продаж', 'Департамент межрегиональных сделок', 'Департамент новостроек', 'Департамент продаж', 'Отдел загородной недвижимости', 'Отдел коммерческой недвижимости', 'Отдел межрегиональных и международных сделок')
),
roster AS (
    SELECT *, CASE WHEN experience_ten_days BETWEEN 0 AND 3 THEN '0_3' WHEN experience_ten_days BETWEEN 4 AND 6 THEN '3_6' WHEN experience_ten_days >= 7 THEN '6_plus' END AS experience,
           CASE WHEN old_experience_ten_days BETWEEN 0 AND 3 THEN '0_3' WHEN old_experience_ten_days BETWEEN 4 AND 6 THEN '3_6' WHEN old_experience_ten_days >= 7 THEN '6_plus' END AS old_experience
    FROM roster_base
),
depositors AS (SELECT DISTINCT rieltor_id FROM raw_deposits WHERE date_deposit >= CAST(DATE '{month}' AS TIMESTAMP) AND date_deposit < CAST(DATE '{month}' + INTERVAL 1 MONTH AS TIMESTAMP) AND rieltor_id IS NOT NULL),
eligible AS (SELECT * FROM roster WHERE rieltor_id IN (SELECT rieltor_id FROM depositors))
SELECT city_name, CAST(nullif(count_if(bucket = '0_3'), 0) AS BIGINT) AS experience_0_3, CAST(nullif(count_if(bucket = '3_6'), 0) AS BIGINT) AS experience_3_6, CAST(nullif(count_if(bucket = '6_plus'), 0) AS BIGINT) AS experience_6_plus, CAST(count_if(bucket = '0_3') + count_if(bucket = '3_6') + count_if(bucket = '6_plus') AS BIGINT) AS sum, DATE '{month}' AS date_deposit
FROM (SELECT DISTINCT city_name, experience AS bucket, rieltor_id FROM eligible WHERE experience IN ('0_3', '3_6', '6_plus'))
GROUP BY city_name

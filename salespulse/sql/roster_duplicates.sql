-- Agents with several eligible roster rows. DuckDB dialect.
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
)
SELECT rieltor_id, count(*) AS roster_rows,
       count(DISTINCT (date_slice, city_name, hrm_id, hrm_name, hsd_id, hsd_name, msd_id, msd_name, rieltor_name,
                       date_employment, experience_ten_days, old_experience_ten_days, experience, old_experience)) AS versions
FROM roster GROUP BY rieltor_id HAVING count(*) > 1

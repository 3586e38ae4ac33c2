-- Agents hired per month, still on the roster and dealing in each later month. DuckDB dialect.
WITH roster AS (
    SELECT period AS month, employee_id AS agent, hsd_id, msd_id, date_employment,
           CASE WHEN experience_month BETWEEN 0 AND 3 THEN 1 WHEN experience_month BETWEEN 4 AND 6 THEN 2 WHEN experience_month >= 7 THEN 3 END AS bucket
    FROM employees
    WHERE period BETWEEN DATE '{first}' AND DATE '{last}'
      AND employee_type = 'Специалист отдела продаж'
      AND employee_work_type = 'Риэлтор'
      AND employee_status_priority
      AND department_name IN ('Отдел новостроек', 'Отдел продаж', 'Департамент межрегиональных сделок', 'Департамент новостроек', 'Департамент продаж', 'Отдел загородной недвижимости', 'Отдел коммерческой недвижимости', 'Отдел межрегиональных и международных сделок')
),
feed AS (
    SELECT date_deal_findep AS deal_date, rieltor_id, object_class FROM deals
    WHERE lower(employee_group_0) = 'нет' AND lower(deal_type_sell_buyer) IN ('покупка', 'продажа')
    UNION ALL
    SELECT date_close_month, rieltor_id, object_class FROM interregional WHERE lower(employee_group_0) = 'нет'
),
dealing AS (
    SELECT DISTINCT r.month, r.agent
    FROM roster r JOIN feed f ON f.rieltor_id = r.agent AND CAST(date_trunc('month', f.deal_date) AS DATE) = r.month
    WHERE f.object_class IN ('Загородная', 'Вторичная', 'Квартира', 'Коммерческая', 'Новостройка', 'Новостройки', 'Прочие поступления')
),
hired AS (
    SELECT agent, CAST(date_trunc('month', min(date_employment)) AS DATE) AS hire_month FROM roster GROUP BY agent
),
months AS (SELECT CAST(unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT h.hire_month,
       CAST(date_diff('month', h.hire_month, m.month) AS INTEGER) AS months_since,
       count(DISTINCT h.agent) AS cohort_agents,
       count(DISTINCT r.agent) AS on_roster,
       count(DISTINCT d.agent) AS dealing,
       count(DISTINCT r.agent) / count(DISTINCT h.agent) AS retention
FROM hired h
JOIN months m ON m.month >= h.hire_month
LEFT JOIN roster r ON r.agent = h.agent AND r.month = m.month
LEFT JOIN dealing d ON d.agent = h.agent AND d.month = m.month
WHERE h.hire_month >= DATE '{first}'
GROUP BY 1, 2

-- Roster and dealing agents of each team by tenure bucket. DuckDB dialect.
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
firsts AS (SELECT agent, min(month) AS first_month FROM dealing GROUP BY agent)
SELECT r.month, r.hsd_id, r.msd_id,
       count(DISTINCT r.agent) AS roster_agents,
       count(DISTINCT r.agent) FILTER (bucket = 1) AS roster_0_3,
       count(DISTINCT r.agent) FILTER (bucket = 2) AS roster_3_6,
       count(DISTINCT r.agent) FILTER (bucket = 3) AS roster_6_plus,
       count(DISTINCT d.agent) AS dealing_agents,
       count(DISTINCT d.agent) FILTER (bucket = 1) AS dealing_0_3,
       count(DISTINCT d.agent) FILTER (bucket = 2) AS dealing_3_6,
       count(DISTINCT d.agent) FILTER (bucket = 3) AS dealing_6_plus,
       count(DISTINCT d.agent) FILTER (bucket = 1 AND f.first_month = r.month) AS first_deals,
       count(DISTINCT d.agent) FILTER (bucket = 1) / nullif(count(DISTINCT r.agent) FILTER (bucket = 1), 0) AS newcomer_rate
FROM roster r
LEFT JOIN dealing d ON d.agent = r.agent AND d.month = r.month
LEFT JOIN firsts f ON f.agent = r.agent
GROUP BY 1, 2, 3

-- Agents of the sales roster of {month} with a classified deal that month,
-- with the OR of their deals' class flags (local deals and every group-0
-- 'no' interregional commission). DuckDB dialect.
WITH roster AS (
    SELECT period AS date_slice, city_name, hrm_id, hrm_name, hsd_id, hsd_name, msd_id, msd_name,
           employee_id AS rieltor_id, employee_name AS rieltor_name,
           experience_month AS experience_ten_days,
           CAST(12 * (year(period) - year(date_employment)) + month(period) - month(date_employment)
                + CASE WHEN day(date_employment) <= 10 THEN 1 ELSE 0 END AS INTEGER) AS old_experience_ten_days
    FROM employees
    WHERE period = DATE '{month}'
      AND employee_type = 'Специалист отдела продаж'
      AND employee_work_type = 'Риэлтор'
      AND employee_status_priority
      AND department_name IN ('Отдел новостроек', 'Отдел продаж', 'Департамент межрегиональных сделок',
                              'Департамент новостроек', 'Департамент продаж', 'Отдел загородной недвижимости',
                              'Отдел коммерческой недвижимости', 'Отдел межрегиональных и международных сделок')
),
feed AS (
    SELECT rieltor_id, object_class FROM deals
    WHERE date_deal_findep >= CAST(DATE '{month}' AS TIMESTAMP)
      AND date_deal_findep < CAST(DATE '{month}' + INTERVAL 1 MONTH AS TIMESTAMP)
      AND lower(employee_group_0) = 'нет'
      AND lower(deal_type_sell_buyer) IN ('покупка', 'продажа')
    UNION ALL
    SELECT rieltor_id, object_class FROM interregional
    WHERE date_close_month >= CAST(DATE '{month}' AS TIMESTAMP)
      AND date_close_month < CAST(DATE '{month}' + INTERVAL 1 MONTH AS TIMESTAMP)
      AND lower(employee_group_0) = 'нет'
),
per_agent AS (
    SELECT rieltor_id,
           bool_or(object_class = 'Загородная') AS country_house,
           bool_or(object_class IN ('Вторичная', 'Квартира')) AS secondary_apartment,
           bool_or(object_class = 'Коммерческая') AS commercial,
           bool_or(object_class IN ('Новостройка', 'Новостройки')) AS new_building,
           bool_or(object_class = 'Прочие поступления') AS other_income
    FROM feed
    WHERE object_class IN ('Загородная', 'Вторичная', 'Квартира', 'Коммерческая', 'Новостройка',
                           'Новостройки', 'Прочие поступления')
    GROUP BY rieltor_id
)
SELECT DISTINCT r.date_slice, r.city_name, r.hrm_id, r.hrm_name, r.hsd_id, r.hsd_name, r.msd_id, r.msd_name,
       r.rieltor_id, r.rieltor_name,
       p.country_house, p.secondary_apartment, p.commercial, p.new_building, p.other_income,
       r.experience_ten_days, r.old_experience_ten_days,
       CASE WHEN r.experience_ten_days BETWEEN 0 AND 3 THEN '0_3'
            WHEN r.experience_ten_days BETWEEN 4 AND 6 THEN '3_6'
            WHEN r.experience_ten_days >= 7 THEN '6_plus' END AS experience,
       CASE WHEN r.old_experience_ten_days BETWEEN 0 AND 3 THEN '0_3'
            WHEN r.old_experience_ten_days BETWEEN 4 AND 6 THEN '3_6'
            WHEN r.old_experience_ten_days >= 7 THEN '6_plus' END AS old_experience
FROM roster r
JOIN per_agent p ON p.rieltor_id = r.rieltor_id

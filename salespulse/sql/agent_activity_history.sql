-- The monthly slice for every month of the range. DuckDB dialect.
WITH roster_base AS (
    SELECT period AS date_slice, city_name, hrm_id, hrm_name, hsd_id, hsd_name, msd_id, msd_name,
           employee_id AS rieltor_id, employee_name AS rieltor_name, date_employment,
           experience_month AS experience_ten_days,
           CAST(12 * (year(period) - year(date_employment)) + month(period) - month(date_employment) + CASE WHEN day(date_employment) <= 10 THEN 1 ELSE 0 END AS INTEGER) AS old_experience_ten_days
    FROM employees
    WHERE period BETWEEN DATE '{first}' AND DATE '{last}'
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
local AS (
    SELECT * FROM deals
    WHERE date_deal_findep >= CAST(DATE '{first}' AS TIMESTAMP) AND date_deal_findep < CAST(DATE '{last}' + INTERVAL 1 MONTH AS TIMESTAMP)
      AND lower(employee_group_0) = 'нет'
      AND lower(deal_type_sell_buyer) IN ('покупка', 'продажа')
),
inter_all AS (
    SELECT * FROM interregional
    WHERE date_close_month >= CAST(DATE '{first}' AS TIMESTAMP) AND date_close_month < CAST(DATE '{last}' + INTERVAL 1 MONTH AS TIMESTAMP)
      AND lower(employee_group_0) = 'нет'
),
inter_strict AS (SELECT * FROM inter_all WHERE (kosmos = 0 AND deal_status = 'Закрыта (успех)' AND deal_sub_type <> 'Общий' AND mortgage_ticket_type IN ('Новостройки', 'Покупка вторичная', 'Покупка гаражи', 'Покупка загородной', 'Покупка коммерческой', 'Продажа вторичная', 'Продажа гаражи', 'Продажа загородной') AND revenue_type IN ('Комиссия (покупатель / наниматель)', 'Комиссия (продавец / наймодатель)', 'Комиссия (услуга)')) OR (kosmos = 1 AND deal_status = 'Закрыта' AND lower(mortgage_ticket_type) IN ('покупка', 'продажа') AND revenue_type = 'Сделка')),
inter_pattern AS (SELECT * FROM inter_all WHERE (kosmos = 0 AND deal_status = 'Закрыта (успех)' AND deal_sub_type <> 'Общий' AND lower(mortgage_ticket_type) <> 'общее' AND lower(revenue_type) LIKE 'комиссия%') OR (kosmos = 1 AND deal_status = 'Закрыта' AND lower(mortgage_ticket_type) IN ('покупка', 'продажа') AND revenue_type = 'Сделка')),
classified AS (
    SELECT * FROM (
        SELECT date_deal_findep AS deal_date, city_name, rieltor_id, coalesce(object_class = 'Загородная', false) AS country_house, coalesce(object_class IN ('Вторичная', 'Квартира'), false) AS secondary_apartment, coalesce(object_class = 'Коммерческая', false) AS commercial, coalesce(object_class IN ('Новостройка', 'Новостройки'), false) AS new_building, coalesce(object_class = 'Прочие поступления', false) AS other_income, scripts_indicator FROM local
        UNION ALL
        SELECT date_close_month, city_name, rieltor_id, coalesce(object_class = 'Загородная', false) AS country_house, coalesce(object_class IN ('Вторичная', 'Квартира'), false) AS secondary_apartment, coalesce(object_class = 'Коммерческая', false) AS commercial, coalesce(object_class IN ('Новостройка', 'Новостройки'), false) AS new_building, coalesce(object_class = 'Прочие поступления', false) AS other_income, scripts_indicator FROM inter_all
    )
    WHERE country_house OR secondary_apartment OR commercial OR new_building OR other_income
),
agent_flags AS (
    SELECT CAST(date_trunc('month', deal_date) AS DATE) AS date_slice, rieltor_id,
           bool_or(country_house) AS country_house, bool_or(secondary_apartment) AS secondary_apartment,
           bool_or(commercial) AS commercial, bool_or(new_building) AS new_building,
           bool_or(other_income) AS other_income
    FROM classified WHERE rieltor_id IS NOT NULL
    GROUP BY 1, 2
),
activity AS (
    SELECT DISTINCT r.date_slice, r.city_name, r.hrm_id, r.hrm_name, r.hsd_id, r.hsd_name, r.msd_id, r.msd_name, r.rieltor_id, r.rieltor_name, f.country_house, f.secondary_apartment, f.commercial, f.new_building, f.other_income, r.experience_ten_days, r.old_experience_ten_days, r.experience, r.old_experience
    FROM roster r JOIN agent_flags f ON f.rieltor_id = r.rieltor_id AND f.date_slice = r.date_slice
)
SELECT * FROM activity

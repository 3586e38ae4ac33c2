-- Activity seen at each month's close against the activity known now. DuckDB dialect.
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
deals_at_close AS (
    SELECT * FROM deals
    WHERE loaded_at < CAST(date_trunc('month', date_deal_findep) + INTERVAL 1 MONTH + INTERVAL 3 DAY AS TIMESTAMP)
),
interregional_at_close AS (
    SELECT * FROM interregional
    WHERE loaded_at < CAST(date_trunc('month', date_close_month) + INTERVAL 1 MONTH + INTERVAL 3 DAY AS TIMESTAMP)
),
local_now AS (
    SELECT * FROM deals
    WHERE date_deal_findep >= CAST(DATE '{first}' AS TIMESTAMP) AND date_deal_findep < CAST(DATE '{last}' + INTERVAL 1 MONTH AS TIMESTAMP) AND lower(employee_group_0) = 'нет' AND lower(deal_type_sell_buyer) IN ('покупка', 'продажа')
),
inter_now AS (SELECT * FROM interregional WHERE date_close_month >= CAST(DATE '{first}' AS TIMESTAMP) AND date_close_month < CAST(DATE '{last}' + INTERVAL 1 MONTH AS TIMESTAMP) AND lower(employee_group_0) = 'нет'),
classified_now AS (
    SELECT * FROM (
        SELECT date_deal_findep AS deal_date, rieltor_id, coalesce(object_class = 'Загородная', false) AS country_house, coalesce(object_class IN ('Вторичная', 'Квартира'), false) AS secondary_apartment, coalesce(object_class = 'Коммерческая', false) AS commercial, coalesce(object_class IN ('Новостройка', 'Новостройки'), false) AS new_building, coalesce(object_class = 'Прочие поступления', false) AS other_income FROM local_now
        UNION ALL
        SELECT date_close_month, rieltor_id, coalesce(object_class = 'Загородная', false) AS country_house, coalesce(object_class IN ('Вторичная', 'Квартира'), false) AS secondary_apartment, coalesce(object_class = 'Коммерческая', false) AS commercial, coalesce(object_class IN ('Новостройка', 'Новостройки'), false) AS new_building, coalesce(object_class = 'Прочие поступления', false) AS other_income FROM inter_now
    ) WHERE country_house OR secondary_apartment OR commercial OR new_building OR other_income
),
per_agent_now AS (
    SELECT CAST(date_trunc('month', c.deal_date) AS DATE) AS date_slice, c.rieltor_id,
           bool_or(country_house) AS country_house, bool_or(secondary_apartment) AS secondary_apartment,
           bool_or(commercial) AS commercial, bool_or(new_building) AS new_building, bool_or(other_income) AS other_income
    FROM classified_now c
    WHERE c.rieltor_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM roster r WHERE r.rieltor_id = c.rieltor_id
                  AND r.date_slice = CAST(date_trunc('month', c.deal_date) AS DATE))
    GROUP BY 1, 2
),
local_close AS (
    SELECT * FROM deals_at_close
    WHERE date_deal_findep >= CAST(DATE '{first}' AS TIMESTAMP) AND date_deal_findep < CAST(DATE '{last}' + INTERVAL 1 MONTH AS TIMESTAMP) AND lower(employee_group_0) = 'нет' AND lower(deal_type_sell_buyer) IN ('покупка', 'продажа')
),
inter_close AS (SELECT * FROM interregional_at_close WHERE date_close_month >= CAST(DATE '{first}' AS TIMESTAMP) AND date_close_month < CAST(DATE '{last}' + INTERVAL 1 MONTH AS TIMESTAMP) AND lower(employee_group_0) = 'нет'),
classified_close AS (
    SELECT * FROM (
        SELECT date_deal_findep AS deal_date, rieltor_id, coalesce(object_class = 'Загородная', false) AS country_house, coalesce(object_class IN ('Вторичная', 'Квартира'), false) AS secondary_apartment, coalesce(object_class = 'Коммерческая', false) AS commercial, coalesce(object_class IN ('Новостройка', 'Новостройки'), false) AS new_building, coalesce(object_class = 'Прочие поступления', false) AS other_income FROM local_close
        UNION ALL
        SELECT date_close_month, rieltor_id, coalesce(object_class = 'Загородная', false) AS country_house, coalesce(object_class IN ('Вторичная', 'Квартира'), false) AS secondary_apartment, coalesce(object_class = 'Коммерческая', false) AS commercial, coalesce(object_class IN ('Новостройка', 'Новостройки'), false) AS new_building, coalesce(object_class = 'Прочие поступления', false) AS other_income FROM inter_close
    ) WHERE country_house OR secondary_apartment OR commercial OR new_building OR other_income
),
per_agent_close AS (
    SELECT CAST(date_trunc('month', c.deal_date) AS DATE) AS date_slice, c.rieltor_id,
           bool_or(country_house) AS country_house, bool_or(secondary_apartment) AS secondary_apartment,
           bool_or(commercial) AS commercial, bool_or(new_building) AS new_building, bool_or(other_income) AS other_income
    FROM classified_close c
    WHERE c.rieltor_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM roster r WHERE r.rieltor_id = c.rieltor_id
                  AND r.date_slice = CAST(date_trunc('month', c.deal_date) AS DATE))
    GROUP BY 1, 2
),
cal AS (SELECT CAST(generate_series AS DATE) AS month FROM generate_series(CAST(DATE '{first}' AS TIMESTAMP), CAST(DATE '{last}' AS TIMESTAMP), INTERVAL 1 MONTH)),
marks AS (
    SELECT n.date_slice AS month, c.rieltor_id IS NOT NULL AS at_close, coalesce(n.country_house <> c.country_house OR n.secondary_apartment <> c.secondary_apartment OR n.commercial <> c.commercial OR n.new_building <> c.new_building OR n.other_income <> c.other_income, false) AS changed
    FROM per_agent_now n LEFT JOIN per_agent_close c ON c.date_slice = n.date_slice AND c.rieltor_id = n.rieltor_id
),
counts AS (
    SELECT month, count(CASE WHEN at_close THEN 1 END) AS agents_at_close, count(*) AS agents_now,
           count(CASE WHEN NOT at_close THEN 1 END) AS agents_added,
           count(CASE WHEN at_close AND changed THEN 1 END) AS agents_with_new_classes
    FROM marks GROUP BY month
)
SELECT cal.month, CAST(coalesce(agents_at_close, 0) AS BIGINT) AS agents_at_close,
       CAST(coalesce(agents_now, 0) AS BIGINT) AS agents_now, CAST(coalesce(agents_added, 0) AS BIGINT) AS agents_added,
       CAST(coalesce(agents_with_new_classes, 0) AS BIGINT) AS agents_with_new_classes
FROM cal LEFT JOIN counts ON counts.month = cal.month

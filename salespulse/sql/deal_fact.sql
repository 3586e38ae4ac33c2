-- Every deal once, in its latest version, with listed city and team. DuckDB dialect.
WITH latest AS (
    SELECT 'local' AS feed, deal_id AS id, date_deal_findep AS deal_date, rieltor_id, object_class, city_name AS source_city, loaded_at,
           lower(employee_group_0) = 'нет' AND lower(deal_type_sell_buyer) IN ('покупка', 'продажа') AS counts
    FROM deals QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY loaded_at DESC) = 1
    UNION ALL
    SELECT 'interregional', commission_id, date_close_month, rieltor_id, object_class, city_name, loaded_at, lower(employee_group_0) = 'нет'
    FROM interregional QUALIFY row_number() OVER (PARTITION BY commission_id ORDER BY loaded_at DESC) = 1
),
classed AS (
    SELECT *, CAST(date_trunc('month', deal_date) AS DATE) AS month,
           CASE WHEN object_class = 'Загородная' THEN 'country_house' WHEN object_class IN ('Вторичная', 'Квартира') THEN 'secondary_apartment'
                WHEN object_class = 'Коммерческая' THEN 'commercial' WHEN object_class IN ('Новостройка', 'Новостройки') THEN 'new_building'
                WHEN object_class = 'Прочие поступления' THEN 'other_income' END AS property_class
    FROM latest
),
spelled AS (SELECT *, lower(regexp_replace(city_name, '^[\s\v\x{{0085}}\p{{Z}}]+|[\s\v\x{{0085}}\p{{Z}}]+$', '', 'g')) AS spelling FROM cities),
located AS (
    SELECT d.feed, d.id, d.deal_date, d.month, d.rieltor_id, d.property_class,
           coalesce(d.counts AND d.property_class IS NOT NULL AND d.month IS NOT NULL, false) AS counted,
           d.source_city, c.city_name, c.country_name, c.region_name, d.loaded_at
    FROM classed d
    LEFT JOIN spelled c ON c.spelling = lower(regexp_replace(d.source_city, '^[\s\v\x{{0085}}\p{{Z}}]+|[\s\v\x{{0085}}\p{{Z}}]+$', '', 'g'))
    QUALIFY row_number() OVER (PARTITION BY d.feed, d.id ORDER BY CASE WHEN c.city_name = d.source_city THEN 0 ELSE 1 END, c.city_name) = 1
),
teams AS (
    SELECT period AS month, employee_id AS rieltor_id, hsd_id, msd_id
    FROM employees
    WHERE employee_type = 'Специалист отдела продаж'
      AND employee_work_type = 'Риэлтор'
      AND employee_status_priority
      AND department_name IN ('Отдел новостроек', 'Отдел продаж', 'Департамент межрегиональных сделок', 'Департамент новостроек', 'Департамент продаж', 'Отдел загородной недвижимости', 'Отдел коммерческой недвижимости', 'Отдел межрегиональных и международных сделок')
    QUALIFY row_number() OVER (PARTITION BY period, employee_id ORDER BY hsd_id NULLS LAST, msd_id NULLS LAST) = 1
)
SELECT l.feed, l.id, l.deal_date, l.month, l.rieltor_id, l.property_class, l.counted, l.source_city,
       l.city_name, l.country_name, l.region_name, t.hsd_id, t.msd_id, l.loaded_at
FROM located l LEFT JOIN teams t ON t.month = l.month AND t.rieltor_id = l.rieltor_id

-- Counted deals per month by region, country and in all. DuckDB dialect.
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
counted AS (SELECT * FROM located WHERE counted AND month BETWEEN DATE '{first}' AND DATE '{last}'),
report AS (
    SELECT month, 'region' AS level, country_name, region_name, count(*) AS deals, count(DISTINCT rieltor_id) AS agents FROM counted GROUP BY ALL
    UNION ALL
    SELECT month, 'country', country_name, NULL, count(*), count(DISTINCT rieltor_id) FROM counted GROUP BY month, country_name
    UNION ALL
    SELECT month, 'all', NULL, NULL, count(*), count(DISTINCT rieltor_id) FROM counted GROUP BY month
)
SELECT r.*, CASE WHEN r.month >= DATE '{first}' + INTERVAL 12 MONTH THEN coalesce(b.deals, 0) END AS deals_year_before
FROM report r
LEFT JOIN report b ON b.month = r.month - INTERVAL 12 MONTH AND b.level = r.level
     AND b.country_name IS NOT DISTINCT FROM r.country_name AND b.region_name IS NOT DISTINCT FROM r.region_name

-- Failing deal rows per feed and check. DuckDB dialect.
SELECT 'local' AS feed, "check", CAST(rows AS BIGINT) AS rows FROM (
    WITH t AS (SELECT * FROM deals), copies AS (SELECT deal_id, rieltor_id, city_name, object_class, employee_group_0, deal_type_sell_buyer, scripts_indicator, date_deal_findep, loaded_at, count(*) AS n FROM deals GROUP BY ALL)
    SELECT 'agent_null' AS "check", count(*) AS rows FROM t WHERE rieltor_id IS NULL
    UNION ALL SELECT 'date_null', count(*) FROM t WHERE date_deal_findep IS NULL
    UNION ALL SELECT 'date_before_2000', count(*) FROM t WHERE date_deal_findep < TIMESTAMP '2000-01-01 00:00:00'
    UNION ALL SELECT 'date_after_load', count(*) FROM t WHERE date_deal_findep > loaded_at
    UNION ALL SELECT 'class_unknown', count(*) FROM t WHERE object_class IS NULL OR object_class NOT IN ('Загородная', 'Вторичная', 'Квартира', 'Коммерческая', 'Новостройка', 'Новостройки', 'Прочие поступления')
    UNION ALL SELECT 'group0_spacing', count(*) FROM t WHERE lower(employee_group_0) <> 'нет' AND lower(trim(employee_group_0)) = 'нет'
    UNION ALL SELECT 'side_spacing', count(*) FROM t WHERE lower(deal_type_sell_buyer) NOT IN ('покупка', 'продажа') AND lower(trim(deal_type_sell_buyer)) IN ('покупка', 'продажа')
    UNION ALL SELECT 'exact_duplicate', sum(n - 1) FROM copies WHERE n > 1
) WHERE rows > 0
UNION ALL
SELECT 'interregional' AS feed, "check", CAST(rows AS BIGINT) AS rows FROM (
    WITH t AS (SELECT * FROM interregional), copies AS (SELECT commission_id, rieltor_id, city_name, object_class, employee_group_0, scripts_indicator, date_close_month, kosmos, deal_status, deal_sub_type, mortgage_ticket_type, revenue_type, loaded_at, count(*) AS n FROM interregional GROUP BY ALL)
    SELECT 'agent_null' AS "check", count(*) AS rows FROM t WHERE rieltor_id IS NULL
    UNION ALL SELECT 'date_null', count(*) FROM t WHERE date_close_month IS NULL
    UNION ALL SELECT 'date_before_2000', count(*) FROM t WHERE date_close_month < TIMESTAMP '2000-01-01 00:00:00'
    UNION ALL SELECT 'date_after_load', count(*) FROM t WHERE date_close_month > loaded_at
    UNION ALL SELECT 'class_unknown', count(*) FROM t WHERE object_class IS NULL OR object_class NOT IN ('Загородная', 'Вторичная', 'Квартира', 'Коммерческая', 'Новостройка', 'Новостройки', 'Прочие поступления')
    UNION ALL SELECT 'group0_spacing', count(*) FROM t WHERE lower(employee_group_0) <> 'нет' AND lower(trim(employee_group_0)) = 'нет'
    UNION ALL SELECT 'exact_duplicate', sum(n - 1) FROM copies WHERE n > 1
) WHERE rows > 0

-- Deal-feed rows of the month in one of the five classes. DuckDB dialect.
WITH local AS (
    SELECT * FROM deals
    WHERE date_deal_findep >= CAST(DATE '{month}' AS TIMESTAMP) AND date_deal_findep < CAST(DATE '{month}' + INTERVAL 1 MONTH AS TIMESTAMP)
      AND lower(employee_group_0) = 'нет'
      AND lower(deal_type_sell_buyer) IN ('покупка', 'продажа')
),
inter_all AS (
    SELECT * FROM interregional
    WHERE date_close_month >= CAST(DATE '{month}' AS TIMESTAMP) AND date_close_month < CAST(DATE '{month}' + INTERVAL 1 MONTH AS TIMESTAMP)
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
)
SELECT * FROM classified

-- Commissions admitted by each policy per month. DuckDB dialect.
WITH local AS (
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
cal AS (SELECT CAST(generate_series AS DATE) AS month FROM generate_series(CAST(DATE '{first}' AS TIMESTAMP), CAST(DATE '{last}' AS TIMESTAMP), INTERVAL 1 MONTH)),
s AS (SELECT CAST(date_trunc('month', date_close_month) AS DATE) AS month, count(*) AS n FROM inter_strict GROUP BY 1),
p AS (SELECT CAST(date_trunc('month', date_close_month) AS DATE) AS month, count(*) AS n FROM inter_pattern GROUP BY 1),
a AS (SELECT CAST(date_trunc('month', date_close_month) AS DATE) AS month, count(*) AS n FROM inter_all GROUP BY 1)
SELECT cal.month, CAST(coalesce(s.n, 0) AS BIGINT) AS strict_rows, CAST(coalesce(p.n, 0) AS BIGINT) AS pattern_rows,
       CAST(coalesce(a.n, 0) AS BIGINT) AS all_rows
FROM cal LEFT JOIN s ON s.month = cal.month LEFT JOIN p ON p.month = cal.month LEFT JOIN a ON a.month = cal.month

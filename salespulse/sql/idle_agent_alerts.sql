-- Agents on the roster without a deal for 45 days, as of the end of 2025. DuckDB dialect.
WITH feed AS (
    SELECT date_deal_findep AS deal_date, rieltor_id, object_class FROM deals
    WHERE lower(employee_group_0) = 'нет' AND lower(deal_type_sell_buyer) IN ('покупка', 'продажа')
    UNION ALL
    SELECT date_close_month, rieltor_id, object_class FROM interregional WHERE lower(employee_group_0) = 'нет'
),
days AS (
    SELECT DISTINCT rieltor_id, CAST(deal_date AS DATE) AS day FROM feed
    WHERE rieltor_id IS NOT NULL AND deal_date < TIMESTAMP '2026-01-01'
      AND object_class IN ('Загородная', 'Вторичная', 'Квартира', 'Коммерческая', 'Новостройка', 'Новостройки', 'Прочие поступления')
),
gaps AS (SELECT rieltor_id, day AS last_deal_on, day + 45 AS alert_on, lead(day) OVER (PARTITION BY rieltor_id ORDER BY day) AS resumed_on FROM days)
SELECT rieltor_id, last_deal_on, alert_on, resumed_on FROM gaps
WHERE alert_on <= DATE '2025-12-31' AND (resumed_on IS NULL OR resumed_on > alert_on)
  AND (rieltor_id, date_trunc('month', alert_on)) IN (SELECT (agent, month) FROM {roster})

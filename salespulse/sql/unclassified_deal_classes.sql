-- Object classes outside the reported classes. DuckDB dialect.
SELECT feed, object_class, count(*) AS rows, count(DISTINCT rieltor_id) AS agents
FROM (
    SELECT 'local' AS feed, object_class, rieltor_id FROM deals
    UNION ALL SELECT 'interregional', object_class, rieltor_id FROM interregional
)
WHERE object_class IS NULL OR object_class NOT IN ('Загородная', 'Вторичная', 'Квартира', 'Коммерческая', 'Новостройка', 'Новостройки', 'Прочие поступления')
GROUP BY feed, object_class

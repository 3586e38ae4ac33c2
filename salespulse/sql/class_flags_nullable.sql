-- Class flags of every object class; NULL class gives NULL flags. DuckDB dialect.
SELECT object_class, object_class = 'Загородная' AS country_house, object_class IN ('Вторичная', 'Квартира') AS secondary_apartment, object_class = 'Коммерческая' AS commercial, object_class IN ('Новостройка', 'Новостройки') AS new_building, object_class = 'Прочие поступления' AS other_income
FROM (SELECT object_class FROM deals UNION SELECT object_class FROM interregional)

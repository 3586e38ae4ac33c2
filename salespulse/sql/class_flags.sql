-- Class flags of every object class; NULL class gives false flags. DuckDB dialect.
SELECT object_class, coalesce(object_class = 'Загородная', false) AS country_house, coalesce(object_class IN ('Вторичная', 'Квартира'), false) AS secondary_apartment, coalesce(object_class = 'Коммерческая', false) AS commercial, coalesce(object_class IN ('Новостройка', 'Новостройки'), false) AS new_building, coalesce(object_class = 'Прочие поступления', false) AS other_income
FROM (SELECT object_class FROM deals UNION SELECT object_class FROM interregional)

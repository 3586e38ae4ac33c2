-- Bucket of every HR tenure value. DuckDB dialect.
SELECT experience_month, CASE WHEN experience_month BETWEEN 0 AND 3 THEN '0_3' WHEN experience_month BETWEEN 4 AND 6 THEN '3_6' WHEN experience_month >= 7 THEN '6_plus' END AS bucket FROM (SELECT DISTINCT experience_month FROM employees)

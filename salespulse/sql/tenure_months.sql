-- Computed tenure at the month of every hire date. DuckDB dialect.
SELECT date_employment, CAST(12 * (year(DATE '{month}') - year(date_employment)) + month(DATE '{month}') - month(date_employment) + CASE WHEN day(date_employment) <= 10 THEN 1 ELSE 0 END AS INTEGER) AS tenure
FROM (SELECT DISTINCT date_employment FROM employees WHERE date_employment IS NOT NULL)

-- Run date to reporting month over the dates of deal arrivals. DuckDB dialect.
SELECT as_of, CAST(date_trunc('month', as_of - INTERVAL 3 DAY) AS DATE) AS month
FROM (SELECT DISTINCT CAST(loaded_at AS DATE) AS as_of FROM deals WHERE loaded_at IS NOT NULL)

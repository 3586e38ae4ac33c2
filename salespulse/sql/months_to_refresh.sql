-- Months with rows loaded after the watermark. DuckDB dialect.
WITH arrivals AS (
    SELECT CAST(date_trunc('month', date_deal_findep) AS DATE) AS month, true AS is_local FROM deals
    WHERE loaded_at > TIMESTAMP '{watermark}' AND date_deal_findep IS NOT NULL
    UNION ALL
    SELECT CAST(date_trunc('month', date_close_month) AS DATE), false FROM interregional
    WHERE loaded_at > TIMESTAMP '{watermark}' AND date_close_month IS NOT NULL
)
SELECT month, CAST(count_if(is_local) AS BIGINT) AS local_rows, CAST(count_if(NOT is_local) AS BIGINT) AS interregional_rows
FROM arrivals GROUP BY month

-- Share of agents still on the roster by tenure and directorate. DuckDB dialect.
WITH agents AS (
    SELECT agent, min(date_employment) AS hired, min(month) AS first_month, max(month) AS last_month
    FROM {roster} WHERE month BETWEEN DATE '{first}' AND DATE '{last}'
    GROUP BY agent HAVING count(date_employment) > 0
),
watched AS (
    SELECT a.agent, min(r.hrm_id) AS hrm_id, a.last_month < DATE '{last}' AS leaves,
           greatest(0, date_diff('month', a.hired, a.first_month)) AS since, greatest(0, date_diff('month', a.hired, a.last_month)) AS until
    FROM agents a JOIN {roster} r ON r.agent = a.agent AND r.month = a.first_month
    GROUP BY ALL
),
steps AS (SELECT hrm_id, leaves, until, unnest(generate_series(since, until)) AS tenure FROM watched),
counts AS (
    SELECT hrm_id, CAST(tenure AS INTEGER) AS tenure, count(*) AS at_risk, count(*) FILTER (WHERE leaves AND tenure = until) AS leavers
    FROM steps GROUP BY ALL
)
SELECT *, product(1 - leavers / at_risk) OVER (PARTITION BY hrm_id ORDER BY tenure) AS survival FROM counts

-- Stretches of an employee's snapshots with the same city and team. DuckDB dialect.
WITH held AS (
    SELECT DISTINCT employee_id, period, city_name, hrm_id, hsd_id, msd_id FROM employees WHERE employee_status_priority
),
own_periods AS (
    SELECT employee_id, period, lag(period) OVER (PARTITION BY employee_id ORDER BY period) AS period_before
    FROM (SELECT DISTINCT employee_id, period FROM held)
),
starts AS (
    SELECT h.*, CASE WHEN lag(h.period) OVER assignment IS NOT DISTINCT FROM p.period_before AND p.period_before IS NOT NULL THEN 0 ELSE 1 END AS starts
    FROM held h JOIN own_periods p USING (employee_id, period)
    WINDOW assignment AS (PARTITION BY h.employee_id, city_name, hrm_id, hsd_id, msd_id ORDER BY h.period)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY employee_id, city_name, hrm_id, hsd_id, msd_id ORDER BY period) AS stretch FROM starts
)
SELECT employee_id, city_name, hrm_id, hsd_id, msd_id, min(period) AS valid_from, max(period) AS valid_to,
       CAST(count(*) AS INTEGER) AS months, max(period) = (SELECT max(period) FROM employees) AS is_current
FROM numbered GROUP BY employee_id, city_name, hrm_id, hsd_id, msd_id, stretch

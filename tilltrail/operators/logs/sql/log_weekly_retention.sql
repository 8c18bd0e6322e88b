WITH weeks AS (
    SELECT *, min(week) OVER (PARTITION BY ip) AS cohort_week
    FROM (SELECT DISTINCT ip, date_trunc('week', ts)::DATE AS week FROM {{hits}})
), grid AS (
    SELECT cohort_week,
        unnest(generate_series(0, ((SELECT max(week) FROM weeks) - cohort_week) // 7))::INT AS week_offset,
        cohort_size
    FROM (SELECT cohort_week, count(DISTINCT ip) AS cohort_size FROM weeks GROUP BY ALL)
)
SELECT grid.*, count(ip) AS active_clients, count(ip) / cohort_size * 100 AS retention_pct
FROM grid LEFT JOIN weeks ON weeks.cohort_week = grid.cohort_week AND week = grid.cohort_week + 7 * week_offset
GROUP BY grid.cohort_week, week_offset, cohort_size

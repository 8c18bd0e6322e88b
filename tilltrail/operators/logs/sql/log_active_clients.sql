WITH days AS (
    SELECT *, min(day) OVER (PARTITION BY ip) AS first_day FROM (SELECT DISTINCT ip, ts::DATE AS day FROM {{hits}})
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS log_date FROM days
)
SELECT log_date, count(DISTINCT ip) FILTER (day = log_date) AS daily_clients,
    count(DISTINCT ip) FILTER (day > log_date - 7) AS weekly_clients, count(DISTINCT ip) AS monthly_clients,
    count(DISTINCT ip) FILTER (first_day = log_date) AS new_clients
FROM calendar LEFT JOIN days ON day BETWEEN log_date - 27 AND log_date
GROUP BY log_date

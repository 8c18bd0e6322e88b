SELECT window_start, window_start + INTERVAL 10 MINUTES AS window_end, count(*) AS requests,
    count(*) FILTER (status >= 400) AS errors, avg(if(status >= 400, 100, 0)) AS error_pct
FROM (
    SELECT status, time_bucket(INTERVAL 5 MINUTES, ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM {{punctual_hits}}
)
GROUP BY window_start

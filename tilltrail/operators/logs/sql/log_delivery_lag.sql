SELECT web_node, arrived_at::DATE AS arrival_date, count(*) AS requests,
    avg(if(arrived_at > ts + INTERVAL 1 HOUR, 100, 0)) AS late_pct, min(seconds) AS lag_min,
    list(seconds ORDER BY seconds)[(50 * count(*) + 99) // 100] AS lag_p50,
    list(seconds ORDER BY seconds)[(99 * count(*) + 99) // 100] AS lag_p99, max(seconds) AS lag_max
FROM (SELECT *, date_diff('second', ts, arrived_at) AS seconds FROM {{hits}})
GROUP BY ALL

SELECT ip, count(*) AS requests, max(rate) AS peak_requests, first(ts ORDER BY rate DESC, ts) AS peak_start
FROM (
    SELECT ip, ts,
        count(*) OVER (PARTITION BY ip ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING) AS rate
    FROM {{hits}}
)
GROUP BY ip

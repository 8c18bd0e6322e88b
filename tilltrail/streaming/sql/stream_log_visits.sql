WITH pauses AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY ip ORDER BY ts) + INTERVAL 30 MINUTES AS paused FROM {{punctual_hits}}
)
SELECT ip, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS requests,
    count(*) FILTER (status >= 400) AS errors,
    try_cast(sum(response_size) AS BIGINT) AS bytes
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY ip ORDER BY ts) AS visit FROM pauses)
GROUP BY ip, visit

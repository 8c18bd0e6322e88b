WITH hits AS (
    SELECT *, date_trunc('hour', ts) AS hour_start FROM {{hits}}
), grid AS (
    SELECT web_node,
        unnest((SELECT generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR) FROM hits)) AS hour_start
    FROM (SELECT DISTINCT web_node FROM hits)
)
SELECT web_node, hour_start, count(ip) AS requests, count(*) FILTER (status >= 400) AS errors,
    avg(if(status >= 400, 100, 0)) AS error_pct, try_cast(coalesce(sum(response_size), 0) AS BIGINT) AS bytes,
    count(DISTINCT ip) AS clients
FROM grid LEFT JOIN hits USING (web_node, hour_start)
GROUP BY ALL

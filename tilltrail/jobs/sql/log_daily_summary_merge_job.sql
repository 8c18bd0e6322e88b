SELECT ts::DATE AS log_date, web_node, count(*) AS requests, count(*) FILTER (status >= 400) AS errors,
    avg(if(status >= 400, 100, 0)) AS error_pct, try_cast(sum(response_size) AS BIGINT) AS bytes,
    count(DISTINCT ip) AS clients
FROM {{hits}}
GROUP BY ALL

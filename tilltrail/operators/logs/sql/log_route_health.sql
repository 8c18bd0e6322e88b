SELECT method,
    array_to_string([if(regexp_full_match(part, '\d+'), '{id}', part) FOR part IN string_split(path, '/')], '/')
        AS route,
    count(*) AS requests,
    count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
    avg(if(status >= 400, 100, 0)) AS error_pct,
    try_cast(sum(response_size) AS BIGINT) AS bytes,
    list(response_size ORDER BY response_size)[(50 * count(*) + 99) // 100] AS size_p50,
    list(response_size ORDER BY response_size)[(95 * count(*) + 99) // 100] AS size_p95
FROM {{hits}}
GROUP BY method, route

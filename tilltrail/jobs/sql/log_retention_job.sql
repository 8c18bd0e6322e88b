SELECT log_date, status,
    if(log_date < (SELECT max(arrived_at)::DATE - 14 FROM access_log), 'archive', 'detail') AS tier, requests, bytes
FROM (
    SELECT ts::DATE AS log_date, status, count(*) AS requests, try_cast(sum(response_size) AS BIGINT) AS bytes
    FROM {{hits}} GROUP BY ALL
)

SELECT * EXCLUDE (f, local_time, shift), f.ip, nullif(f.user_name, '-') AS user_name,
    local_time - to_minutes(if(f.sign = '-', -1, 1) * (shift // 100 * 60 + shift % 100)) AS ts,
    f.method, f.resource, split_part(f.resource, '?', 1) AS path,
    nullif(nullif(f.referrer, ''), '-') AS referrer, nullif(nullif(f.agent, ''), '-') AS agent,
    f.method = 'GET' AND status BETWEEN 200 AND 399 AND path NOT LIKE '%.%' AND path NOT LIKE '/api/%' AS is_page_view
FROM (
    SELECT *, try_strptime(f.clock, '%d/%b/%Y:%H:%M:%S') AS local_time, try_cast(f.shift AS INT) AS shift
    FROM {{log_fields}}
)
WHERE status IS NOT NULL AND response_size IS NOT NULL AND strftime(local_time, '%d/%b/%Y:%H:%M:%S') = f.clock
    AND year(local_time) BETWEEN 1970 AND 2099 AND shift <= 1800 AND shift % 100 < 60

SELECT ip, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS requests, count(*) FILTER (status >= 400) AS errors,
    last(resource ORDER BY ts, line_id) AS last_resource,
    last(user_name ORDER BY ts, line_id) FILTER (user_name IS NOT NULL) AS last_user
FROM {{hits}}
GROUP BY ip

SELECT line_id, ip, user_name, ts, method, resource, path, status, response_size, referrer, agent, is_page_view
FROM {{hits}}

SELECT ip, visit_start, max(ts) AS visit_end, count(*) AS requests, count(*) FILTER (is_page_view) AS page_views,
    count(*) FILTER (status >= 400) AS errors,
    first(path ORDER BY ts, line_id) FILTER (is_page_view) AS entry_path,
    last(path ORDER BY ts, line_id) FILTER (is_page_view) AS exit_path
FROM {{hits_in_visits}}
GROUP BY ip, visit_start

SELECT entry_path, count(*) AS visits, count(*) FILTER (page_views = 1) AS bounces,
    avg(if(page_views = 1, 100, 0)) AS bounce_pct, avg(page_views) AS mean_page_views,
    avg(date_diff('second', visit_start, visit_end)) AS mean_seconds
FROM {{log_visits}}
WHERE entry_path IS NOT NULL
GROUP BY entry_path

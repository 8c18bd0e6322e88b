SELECT from_path, to_path, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share,
    avg(seconds) AS mean_seconds
FROM (
    SELECT lag(path) OVER visit AS from_path, path AS to_path, date_diff('second', lag(ts) OVER visit, ts) AS seconds
    FROM {{hits_in_visits}}
    WHERE is_page_view
    WINDOW visit AS (PARTITION BY ip, visit_start ORDER BY ts, line_id)
)
WHERE from_path IS NOT NULL
GROUP BY from_path, to_path

SELECT regexp_extract(referrer, '^https://shop\.example([^?#]*)', 1) AS source, path AS target, count(*) AS weight
FROM {{hits}}
WHERE is_page_view AND starts_with(referrer, 'https://shop.example/') AND source != target
GROUP BY ALL

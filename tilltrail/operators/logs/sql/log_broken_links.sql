WITH hits AS (
    SELECT *, max(ts) FILTER (status BETWEEN 200 AND 299) OVER (PARTITION BY path) AS served FROM {{hits}}
)
SELECT path, regexp_extract(referrer, '^[^?#]*') AS referring_page, count(*) AS requests, count(DISTINCT ip) AS clients,
    min(ts) AS first_seen, max(ts) AS last_seen, max(served) AS last_served
FROM hits
WHERE status IN (404, 410) AND referrer IS NOT NULL
GROUP BY ALL

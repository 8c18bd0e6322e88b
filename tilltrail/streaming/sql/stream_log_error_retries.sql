WITH hits AS {{punctual_hits}}
SELECT failure.line_id, failure.ip, failure.resource, failure.ts, count(retry.ts) AS retries,
    count(*) FILTER (retry.status BETWEEN 200 AND 399) > 0 AS recovered
FROM hits AS failure LEFT JOIN hits AS retry
    ON retry.ip = failure.ip AND retry.method = failure.method AND retry.resource = failure.resource
    AND retry.ts > failure.ts AND retry.ts <= failure.ts + INTERVAL 5 MINUTES
WHERE failure.status BETWEEN 500 AND 599
GROUP BY ALL

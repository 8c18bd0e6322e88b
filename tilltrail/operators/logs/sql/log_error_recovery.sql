WITH hits AS {{hits}}
SELECT failure.line_id, failure.ip, failure.resource, failure.ts, success.line_id AS recovery_line_id,
    date_diff('second', failure.ts, success.ts) AS wait_seconds
FROM hits AS failure LEFT JOIN (SELECT * FROM hits WHERE status BETWEEN 200 AND 399) AS success
    ON success.ip = failure.ip AND success.method = failure.method AND success.resource = failure.resource
    AND success.ts > failure.ts
WHERE failure.status BETWEEN 500 AND 599
QUALIFY row_number() OVER (PARTITION BY failure.line_id ORDER BY success.ts, success.line_id) = 1

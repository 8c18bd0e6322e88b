WITH attempts AS (
    SELECT line_id, ip, ts, status >= 400 AS failed,
        lag(status) OVER turns >= 400 AND ts <= lag(ts) OVER turns + INTERVAL 10 MINUTES AS follows_failure,
        lead(status) OVER turns < 400 AND lead(ts) OVER turns <= ts + INTERVAL 10 MINUTES AS precedes_success
    FROM {{hits}}
    WHERE method = 'POST' AND path = '/account/signin' AND (status IN (401, 403) OR status BETWEEN 200 AND 399)
    WINDOW turns AS (PARTITION BY ip ORDER BY ts, line_id)
), failures AS (
    SELECT *, count(*) FILTER (follows_failure IS NOT TRUE) OVER (PARTITION BY ip ORDER BY ts, line_id) AS run
    FROM attempts WHERE failed
)
SELECT first(line_id ORDER BY ts, line_id) AS first_line_id, ip, min(ts) AS run_start, max(ts) AS run_end,
    count(*) AS failures, bool_or(precedes_success IS TRUE) AS broke_in
FROM failures
GROUP BY ip, run
HAVING count(*) >= 5

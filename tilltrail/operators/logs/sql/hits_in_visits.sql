-- Hits with the start of their visit.
SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY ip ORDER BY ts, line_id) AS visit_start
FROM (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY ip ORDER BY ts, line_id) + INTERVAL 30 MINUTES, true) AS opens
    FROM {{hits}}
)

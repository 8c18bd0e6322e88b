WITH steps AS (
    SELECT *, line_no - lag(line_no, 1, 0) OVER (PARTITION BY file_id ORDER BY line_no) AS step FROM access_log
)
SELECT steps.file_id, count(*) AS deliveries, count(*) - count(DISTINCT steps.line_no) AS repeats,
    max(steps.line_no) - count(DISTINCT steps.line_no) AS missing_lines, max(step) - 1 AS longest_gap,
    count(*) FILTER (hits.arrived_at > hits.ts + INTERVAL 1 HOUR) AS late_hits
FROM steps LEFT JOIN {{hits}} AS hits USING (line_id)
GROUP BY steps.file_id

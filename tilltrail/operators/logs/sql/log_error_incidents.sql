WITH hits AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, ts) AS opening, status BETWEEN 500 AND 599 AS failed FROM {{hits}}
), bad AS (
    SELECT opening, opening - to_minutes(5 * row_number() OVER (ORDER BY opening)) AS incident
    FROM hits GROUP BY opening HAVING count(*) >= 5 AND 5 * count(*) FILTER (failed) >= count(*)
), inside AS (
    SELECT *, count(*) FILTER (failed) OVER (PARTITION BY incident, path) AS path_failures
    FROM hits JOIN bad USING (opening)
)
SELECT min(opening) AS incident_start, max(opening) + INTERVAL 5 MINUTES AS incident_end, count(*) AS requests,
    count(*) FILTER (failed) AS server_errors, count(DISTINCT ip) FILTER (failed) AS affected_clients,
    first(path ORDER BY path_failures DESC, path) AS worst_path
FROM inside
GROUP BY incident

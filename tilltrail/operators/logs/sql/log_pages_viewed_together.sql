WITH viewed AS (
    SELECT *, count(*) OVER (PARTITION BY path) AS visits
    FROM (SELECT DISTINCT ip, visit_start, path FROM {{hits_in_visits}} WHERE is_page_view AND path LIKE '/p/%')
)
SELECT a.path, (row_number() OVER (PARTITION BY a.path ORDER BY count(*) DESC, b.path))::INT AS position,
    b.path AS companion_path, count(*) AS shared_visits, count(*) / a.visits AS confidence,
    count(*) / a.visits / b.visits * (SELECT count(DISTINCT (ip, visit_start)) FROM viewed) AS lift
FROM viewed AS a JOIN viewed AS b USING (ip, visit_start)
WHERE a.path != b.path
GROUP BY a.path, b.path, a.visits, b.visits
HAVING count(*) >= 2
QUALIFY position <= 5

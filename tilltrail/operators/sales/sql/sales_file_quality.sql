SELECT file_id, count(*) AS line_count,
    count(*) FILTER (outcome = 'blank') AS blank_lines,
    count(*) FILTER (outcome = 'header') AS header_lines,
    count(*) FILTER (outcome = 'short_line') AS short_lines,
    count(*) FILTER (outcome = 'bad_date') AS bad_date_lines,
    count(*) FILTER (outcome = 'bad_price') AS bad_price_lines,
    count(*) FILTER (outcome = 'clean') AS clean_lines,
    coalesce(avg(if(outcome = 'clean', 0, 100)) FILTER (skip IS NULL), 0) AS reject_pct
FROM {{classified_sales}}
GROUP BY file_id

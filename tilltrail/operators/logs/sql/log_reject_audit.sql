SELECT web_node, outcome, count(*) AS line_count,
    count(*) / sum(count(*)) OVER (PARTITION BY web_node) * 100 AS share_pct, min(line_id) AS example_line_id
FROM (
    SELECT *, CASE
        WHEN regexp_full_match(coalesce(line, ''), '[\t-\r ]*') THEN 'blank'
        WHEN f.ip = '' THEN 'bad_layout'
        WHEN status IS NULL OR response_size IS NULL THEN 'bad_number'
        WHEN f.sign = '-' THEN 'negative_offset'
        ELSE 'accepted'
    END AS outcome
    FROM {{log_fields}}
)
GROUP BY web_node, outcome

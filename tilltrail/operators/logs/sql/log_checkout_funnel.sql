-- Each visit is spelt out as one letter per step.
SELECT visit_start::DATE AS log_date, count(*) AS visits,
    count(*) FILTER (steps LIKE '%v%') AS reached_product,
    count(*) FILTER (regexp_matches(steps, 'v.*b')) AS reached_basket,
    count(*) FILTER (regexp_matches(steps, 'v.*b.*c')) AS reached_checkout,
    count(*) FILTER (regexp_matches(steps, 'v.*b.*c.*p')) AS reached_payment
FROM (
    SELECT visit_start, string_agg(CASE
        WHEN status NOT BETWEEN 200 AND 399 THEN NULL
        WHEN method = 'GET' AND path LIKE '/p/%' THEN 'v'
        WHEN method = 'GET' AND path = '/basket' THEN 'b'
        WHEN method = 'GET' AND path = '/checkout' THEN 'c'
        WHEN method = 'POST' AND path = '/checkout/pay' THEN 'p'
    END, '' ORDER BY ts, line_id) AS steps
    FROM {{hits_in_visits}}
    GROUP BY ip, visit_start
)
GROUP BY ALL

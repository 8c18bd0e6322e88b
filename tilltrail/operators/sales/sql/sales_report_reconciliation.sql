SELECT city, sum(price) AS city_total,
    coalesce(sum(price) FILTER (reject_reason IS NULL), 0) AS yearly_total,
    coalesce(sum(price) FILTER (reject_reason = 'bad_date'), 0) AS bad_date_total,
    count(*) FILTER (reject_reason = 'short_line') AS short_lines,
    count(*) FILTER (reject_reason = 'bad_date') AS bad_date_lines
FROM {{sales_parse}}
GROUP BY city

SELECT city, year, sum(price) AS total_sales, count(*) AS sale_count, max(arrived_at) AS last_arrived_at
FROM {{sales_parse}} JOIN sales_text USING (line_id)
WHERE reject_reason IS NULL
GROUP BY city, year

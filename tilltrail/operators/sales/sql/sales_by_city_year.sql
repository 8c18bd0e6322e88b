SELECT city, year, sum(price) AS total_sales, count(*) AS sale_count
FROM {{sales_parse}}
WHERE reject_reason IS NULL
GROUP BY city, year

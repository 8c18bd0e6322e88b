SELECT city, sum(price) AS total_sales FROM {{sales_parse}} GROUP BY city

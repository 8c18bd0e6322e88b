SELECT city, year, (row_number() OVER (PARTITION BY city, year ORDER BY total DESC, product))::INT AS position,
    product, total, sale_count
FROM (
    SELECT city, year(sale_date)::INT AS year, product, sum(amount)::DECIMAL(24, 2) AS total, count(*) AS sale_count
    FROM {{clean_sales}} GROUP BY ALL
)
QUALIFY position <= 5

SELECT *,
    (sum(day_total) OVER (days RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(24, 2) AS week_total,
    (sum(day_total) OVER (PARTITION BY city, year(sale_date) ORDER BY sale_date))::DECIMAL(24, 2) AS year_to_date,
    (sale_date - lag(sale_date) OVER days - 1)::INT AS idle_days
FROM (SELECT city, sale_date, sum(amount)::DECIMAL(24, 2) AS day_total FROM {{clean_sales}} GROUP BY ALL)
WINDOW days AS (PARTITION BY city ORDER BY sale_date)

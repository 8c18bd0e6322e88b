SELECT CASE grouping(city, year, month)
        WHEN 0 THEN 'city_month' WHEN 1 THEN 'city_year' WHEN 3 THEN 'city' WHEN 5 THEN 'year' ELSE 'all'
    END AS grain,
    city, year, month, count(*) AS sale_count, sum(amount)::DECIMAL(24, 2) AS total, count(DISTINCT product) AS products
FROM (SELECT *, year(sale_date)::INT AS year, month(sale_date)::INT AS month FROM {{clean_sales}})
GROUP BY GROUPING SETS ((city, year, month), (city, year), (city), (year), ())
HAVING count(*) > 0

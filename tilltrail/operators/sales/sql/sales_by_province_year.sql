SELECT coalesce(province, 'UNKNOWN') AS province, year(sale_date)::INT AS year, count(*) AS sale_count,
    sum(amount)::DECIMAL(24, 2) AS total, count(DISTINCT sales.city) AS cities
FROM {{clean_sales}} AS sales
ASOF LEFT JOIN (SELECT city, valid_from, min(province) AS province FROM city_directory GROUP BY ALL) AS entries
    ON entries.city = sales.city AND entries.valid_from <= sales.sale_date
GROUP BY ALL

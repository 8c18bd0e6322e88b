SELECT *, row_number() OVER ranking AS position, (sum(total) OVER ranking)::DECIMAL(24, 2) AS cumulative_total,
    (sum(total) OVER ranking)::DOUBLE / sum(total) OVER () * 100 AS cumulative_pct
FROM (SELECT city, product, sum(amount)::DECIMAL(24, 2) AS total FROM {{clean_sales}} GROUP BY ALL)
WHERE total > 0
WINDOW ranking AS (ORDER BY total DESC, city, product)

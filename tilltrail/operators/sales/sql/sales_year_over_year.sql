WITH totals AS (
    SELECT city, year(sale_date)::INT AS year, sum(amount)::DECIMAL(24, 2) AS total FROM {{clean_sales}} GROUP BY ALL
)
SELECT now.city, now.year, now.total, earlier.total AS previous_total,
    CASE WHEN earlier.total > 0 THEN (now.total - earlier.total)::DOUBLE / earlier.total * 100 END AS growth_pct,
    CASE WHEN sum(now.total) OVER years > 0 THEN now.total::DOUBLE / sum(now.total) OVER years * 100 END AS share_pct,
    (rank() OVER (years ORDER BY now.total DESC))::INT AS city_rank
FROM totals AS now LEFT JOIN totals AS earlier ON earlier.city = now.city AND earlier.year = now.year - 1
WINDOW years AS (PARTITION BY now.year)

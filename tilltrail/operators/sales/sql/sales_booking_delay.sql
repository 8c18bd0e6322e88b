SELECT *, sum(sale_count) OVER (PARTITION BY month_start ORDER BY months_later)
    / sum(sale_count) OVER (PARTITION BY month_start) * 100 AS known_pct
FROM (
    SELECT date_trunc('month', sale_date)::DATE AS month_start,
        date_diff('month', sale_date, arrived_at)::INT AS months_later,
        count(*) AS sale_count, sum(amount)::DECIMAL(24, 2) AS total
    FROM {{clean_sales}}
    GROUP BY ALL
)

WITH paid AS (
    SELECT * FROM {{clean_sales}} WHERE amount > 0
), medians AS (
    SELECT product, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM paid GROUP BY product HAVING count(*) >= 5
)
SELECT line_id, sale_date, city, product, amount, median_amount
FROM paid JOIN medians USING (product)
WHERE amount > 5 * median_amount OR 5 * amount < median_amount

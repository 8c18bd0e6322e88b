-- Walks through each article's sales and refunds with the number of sales that can still be refunded.
WITH RECURSIVE entries AS (
    SELECT city, product, abs(amount) AS price, sale_date, amount < 0 AS is_refund,
        row_number() OVER (PARTITION BY city, product, abs(amount) ORDER BY sale_date, amount DESC) AS place
    FROM {{clean_sales}}
), walk AS (
    SELECT *, 0 AS refundable FROM entries WHERE place = 1
    UNION ALL
    SELECT entries.*, greatest(refundable + if(walk.is_refund, -1, 1), 0)
    FROM walk JOIN entries ON entries.city = walk.city AND entries.product = walk.product
        AND entries.price = walk.price AND entries.place = walk.place + 1
)
SELECT city, product, price, count(*) AS refunds, count(*) FILTER (refundable = 0) AS uncovered,
    (sum(price) FILTER (refundable = 0))::DECIMAL(24, 2) AS uncovered_amount,
    min(sale_date) FILTER (refundable = 0) AS first_uncovered
FROM walk
WHERE is_refund
GROUP BY ALL
HAVING uncovered > 0

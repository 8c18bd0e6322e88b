-- The rows of a relation named totals, with total_sales as the reports print it.
SELECT *, CASE
    WHEN isnan(total_sales) THEN 'NaN'
    WHEN isinf(total_sales) THEN if(total_sales < 0, '-Infinity', 'Infinity')
    ELSE if(total_sales < 0, '-', '') || abs(total_sales)::VARCHAR::DECIMAL(38, 2)
END AS printed
FROM (SELECT * REPLACE (round(total_sales, 9) AS total_sales) FROM totals)

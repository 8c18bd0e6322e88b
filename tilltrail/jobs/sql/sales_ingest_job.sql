SELECT line_id, 'clean' AS outcome, sale_date, city, product, amount, NULL AS raw_line FROM {{clean_sales}}
UNION ALL
SELECT line_id, outcome, NULL, NULL, NULL, NULL, line
FROM {{classified_sales}}
WHERE skip IS NULL AND outcome != 'clean'

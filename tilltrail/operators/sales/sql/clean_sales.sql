SELECT * EXCLUDE (text, tokens, skip, outcome), try_cast(tokens[1] AS DATE) AS sale_date, tokens[2] AS city,
    tokens[3] AS product, try_cast(tokens[4] AS DECIMAL(14, 2)) AS amount
FROM {{classified_sales}}
WHERE outcome = 'clean'

-- Every sales row with its outcome under the strict reading.
SELECT *, CASE
    WHEN skip IS NOT NULL THEN skip
    WHEN len(tokens) < 4 THEN 'short_line'
    WHEN NOT regexp_full_match(tokens[1], '(19[7-9]\d|20\d\d)-\d\d-\d\d') OR try_cast(tokens[1] AS DATE) IS NULL
        THEN 'bad_date'
    WHEN NOT regexp_full_match(tokens[4], '[+-]?\d{1,12}(\.\d{1,2})?') THEN 'bad_price'
    ELSE 'clean'
END AS outcome
FROM {{sales_tokens}}

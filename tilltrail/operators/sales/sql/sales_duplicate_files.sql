WITH files AS (
    SELECT file_id, min(arrived_at) AS arrival, list(text ORDER BY text) FILTER (skip IS NULL) AS content,
        coalesce(sum(try_cast(tokens[4] AS DECIMAL(14, 2))) FILTER (outcome = 'clean'), 0) AS amount
    FROM {{classified_sales}}
    GROUP BY file_id
)
SELECT file_id, first_value(file_id) OVER (PARTITION BY content ORDER BY arrival, file_id) AS original_file_id,
    len(content) AS line_count, amount::DECIMAL(24, 2) AS excess_amount
FROM files
WHERE len(content) > 0
QUALIFY file_id != original_file_id

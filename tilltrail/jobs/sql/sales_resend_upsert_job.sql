WITH newest AS (
    SELECT * FROM (
        SELECT file_id, 0 AS revision, line_no, line FROM sales_text
        UNION SELECT file_id, revision, line_no, line FROM sales_resends
    )
    QUALIFY revision = max(revision) OVER (PARTITION BY file_id)
)
SELECT file_id, line_no, revision, sale_date, city, product, amount
FROM (WITH sales_text AS (SELECT * FROM newest) SELECT * FROM {{clean_sales}})

SELECT 'sales_text' AS source_table, line, count(*) AS copies FROM sales_text WHERE line IS NOT NULL GROUP BY line
UNION ALL
SELECT 'access_log', line, count(*) FROM access_log WHERE line IS NOT NULL GROUP BY line

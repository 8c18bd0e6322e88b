WITH hits AS {{hits}}, viewed AS (
    SELECT path[4:] AS product, date_trunc('week', ts)::DATE AS week_start, count(*) AS views,
        count(DISTINCT ip) AS viewers
    FROM hits WHERE is_page_view AND path LIKE '/p/_%' GROUP BY ALL
), sold AS (
    SELECT product, date_trunc('week', sale_date)::DATE AS week_start, count(*) AS sales, sum(amount) AS amount
    FROM {{clean_sales}}
    WHERE sale_date BETWEEN (SELECT min(ts)::DATE FROM hits) AND (SELECT max(ts)::DATE FROM hits)
    GROUP BY ALL
)
SELECT product, week_start, coalesce(viewed.views, 0) AS views, coalesce(viewed.viewers, 0) AS viewers,
    coalesce(sales, 0) AS sale_count, coalesce(amount, 0)::DECIMAL(24, 2) AS total,
    coalesce(sales, 0) / viewed.views AS sales_per_view
FROM viewed FULL JOIN sold USING (product, week_start)

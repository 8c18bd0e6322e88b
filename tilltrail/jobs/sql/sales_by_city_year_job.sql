WITH totals AS {{sales_by_city_year}}
SELECT city, year, total_sales, row_number() OVER (ORDER BY city, year) AS position,
    city || repeat(' ', 20 - length(city)) || ' | ' || year || '  ->  ' || repeat(' ', 12 - length(printed)) || printed
        || ' DH' AS report_line
FROM {{printed_totals}}

WITH totals AS {{sales_by_city}}
SELECT city, total_sales, city || ' -> ' || printed AS report_line FROM {{printed_totals}}

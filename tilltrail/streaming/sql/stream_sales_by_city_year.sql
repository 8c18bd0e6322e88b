SELECT * FROM {{sales_by_city_year}}

SELECT resource, count(*) AS requests FROM {{requests}} GROUP BY resource

SELECT ip, count(*) AS requests FROM {{requests}} GROUP BY ip

SELECT file_id, status, count(*) AS requests, try_cast(sum(response_size) AS BIGINT) AS bytes
FROM (SELECT DISTINCT file_id, line_no, line, status, response_size FROM {{requests}})
GROUP BY ALL

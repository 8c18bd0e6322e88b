SELECT if(ts IS NULL, 'quarantine', 'table') AS destination, coalesce(ts, access_log.arrived_at)::DATE AS log_date,
    count(*) AS line_count, sum((status >= 400)::INT)::BIGINT AS errors, try_cast(sum(response_size) AS BIGINT) AS bytes
FROM access_log LEFT JOIN {{hits}} USING (line_id)
GROUP BY ALL

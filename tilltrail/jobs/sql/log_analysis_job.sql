SELECT *, CASE
    WHEN section = 'stats' AND item = 'error_pct' THEN item || ': ' || figure::VARCHAR::DECIMAL(5, 2)
    WHEN section = 'stats' THEN item || ': ' || figure::BIGINT
    ELSE CASE section WHEN 'top_ips' THEN 'client ' WHEN 'top_resources' THEN 'resource ' ELSE 'status ' END
        || item || ': ' || figure::BIGINT || ' requests'
END AS report_line
FROM {{log_report_entries}}

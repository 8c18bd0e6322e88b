SELECT 'stats' AS section, unnest([1, 2, 3]) AS position,
    unnest(['total_requests', 'error_requests', 'error_pct']) AS item,
    unnest([total_requests, error_requests, error_pct]) AS figure
FROM {{log_request_stats}}
UNION ALL SELECT 'top_ips', position, ip, requests FROM {{log_top_ips}}
UNION ALL SELECT 'top_resources', position, resource, requests FROM {{log_top_resources}}
UNION ALL SELECT 'statuses', position, status::VARCHAR, requests FROM {{log_status_distribution}}

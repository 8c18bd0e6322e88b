SELECT * FROM {{log_parse}} WHERE status >= 400

SELECT * FROM {{log_report_entries}}

SELECT * FROM {{hits}} WHERE arrived_at <= ts + INTERVAL 1 HOUR

WITH RECURSIVE bursts AS (
    SELECT DISTINCT ip, ts, count(*) OVER (PARTITION BY ip ORDER BY ts RANGE INTERVAL 299 SECONDS PRECEDING) AS errors
    FROM {{punctual_hits}}
    WHERE status >= 400
    QUALIFY errors >= 10
), alerts AS (
    SELECT ip, min(ts) AS ts FROM bursts GROUP BY ip
    UNION ALL
    SELECT alerts.ip, min(bursts.ts)
    FROM alerts JOIN bursts ON bursts.ip = alerts.ip AND bursts.ts >= alerts.ts + INTERVAL 1 HOUR
    GROUP BY alerts.ip
)
SELECT ip, ts AS alert_ts, errors FROM alerts JOIN bursts USING (ip, ts)

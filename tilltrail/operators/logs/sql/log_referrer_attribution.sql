WITH hits AS (
    SELECT *,
        regexp_replace(lower(regexp_extract(referrer, '^[Hh][Tt][Tt][Pp][Ss]?://([^/:?#]*)', 1)), '^www\.', '') AS host
    FROM {{hits}}
), referrals AS (
    SELECT * FROM hits WHERE host NOT IN ('', 'shop.example')
), payments AS (
    SELECT coalesce(first(referrals.host ORDER BY referrals.ts DESC, referrals.line_id DESC), '(direct)') AS host
    FROM (SELECT * FROM hits WHERE method = 'POST' AND path = '/checkout/pay' AND status BETWEEN 200 AND 399) AS paid
    LEFT JOIN referrals ON referrals.ip = paid.ip AND referrals.ts BETWEEN paid.ts - INTERVAL 7 DAYS AND paid.ts
    GROUP BY paid.line_id
)
SELECT host, count(ip) AS referrals, count(DISTINCT ip) AS clients, count(*) - count(ip) AS payments
FROM (SELECT host, ip FROM referrals UNION ALL SELECT host, NULL FROM payments)
GROUP BY host

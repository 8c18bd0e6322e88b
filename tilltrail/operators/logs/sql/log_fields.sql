-- Every log row with the fields of its line, if that has the layout with either sign of the zone offset.
SELECT *,
    try_cast(f.status AS INT) AS status,
    CASE WHEN f.size = '-' THEN 0 WHEN regexp_full_match(f.size, '[+-]?\d+') THEN try_cast(f.size AS BIGINT) END
        AS response_size
FROM (
    SELECT *, regexp_extract(
        line,
        replace(
            '(?s)^(WORD) - (WORD) \[(WORD) ([+-])(\d{4})\] "(WORD) (WORD) WORD" (\d+) (WORD)', 'WORD', '[^\t-\r ]+'
        ) || '(?: "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)")?',
        ['ip', 'user_name', 'clock', 'sign', 'shift', 'method', 'resource', 'status', 'size', 'referrer', 'agent']
    ) AS f
    FROM access_log
)

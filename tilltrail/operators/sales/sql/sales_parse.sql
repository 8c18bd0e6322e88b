WITH fields AS (
    SELECT line_id, CASE WHEN len(tokens) >= 4 THEN tokens END AS t FROM {{sales_tokens}} WHERE skip IS NULL
), literals AS (
    SELECT *, regexp_extract(
        t[4], '^([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?\d+)[dDfF]?$', ['sign', 'whole', 'part', 'power']
    ) AS hex
    FROM fields
)
SELECT line_id, t[1] AS date_text, coalesce(t[2], 'UNKNOWN') AS city, t[3] AS product,
    CASE
        WHEN regexp_full_match(t[4], '[+-]?NaN') THEN 'NaN'::DOUBLE
        WHEN regexp_full_match(t[4], '[+-]?Infinity') THEN try_cast(t[4] AS DOUBLE)
        WHEN regexp_full_match(t[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?')
            THEN try_cast(rtrim(t[4], 'dDfF') AS DOUBLE)
        WHEN hex.whole || hex.part != '' THEN if(hex.sign = '-', -1, 1)
            * try_cast('0x' || hex.whole || hex.part AS BIGINT)
            * pow(2, try_cast(hex.power AS INT) - 4 * length(hex.part))
        ELSE 0
    END AS price,
    CASE
        WHEN regexp_full_match(t[1], '\d{4}-\d\d-\d\d') AND try_cast(t[1] AS DATE) IS NOT NULL
            THEN t[1][1:4]::INT::VARCHAR
        WHEN regexp_matches(t[1], '^\d{4}') THEN t[1][1:4]
    END AS year,
    CASE WHEN t IS NULL THEN 'short_line' WHEN year IS NULL THEN 'bad_date' END AS reject_reason
FROM literals

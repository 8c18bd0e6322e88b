-- Every sales row with its trimmed text, its tokens, and whether the parsers skip it.
SELECT *, string_split_regex(text, '[\t-\r ]+') AS tokens,
    CASE
        WHEN coalesce(text, '') = '' THEN 'blank' WHEN regexp_matches(text, '^[Dd][Aa][Tt][Ee]') THEN 'header'
    END AS skip
FROM (SELECT *, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text FROM sales_text)

-- Addresses are compared as text of 32 binary digits.
WITH requests AS {{requests}}, addresses AS (
    SELECT text, array_to_string([lpad(bin(octet), 8, '0') FOR octet IN octets], '') AS bits
    FROM (
        SELECT text, try_cast(string_split(text, '.') AS INT[]) AS octets
        FROM (SELECT ip AS text FROM requests UNION SELECT split_part(cidr_block, '/', 1) FROM network_blocks)
        WHERE regexp_full_match(text, '\d{1,3}(\.\d{1,3}){3}')
    )
    WHERE list_max(octets) <= 255
), blocks AS (
    SELECT network_name, try_cast(split_part(cidr_block, '/', 2) AS INT) AS size, left(bits, size) AS prefix
    FROM network_blocks JOIN addresses ON text = split_part(cidr_block, '/', 1)
    WHERE network_name IS NOT NULL AND regexp_full_match(cidr_block, '[^/]*/\d\d?') AND size <= 32
), operators AS (
    SELECT text AS ip, coalesce(first(network_name ORDER BY size DESC, network_name), 'UNLISTED') AS name
    FROM addresses LEFT JOIN blocks ON starts_with(bits, prefix)
    WHERE text IN (SELECT ip FROM requests)
    GROUP BY text
)
SELECT coalesce(name, 'NOT_IPV4') AS network_name, count(*) AS requests, count(*) FILTER (status >= 400) AS errors,
    try_cast(sum(response_size) AS BIGINT) AS bytes, count(DISTINCT ip) AS clients
FROM requests LEFT JOIN operators USING (ip)
GROUP BY ALL

WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT page_id, if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS rest,
        split_part(split_part(rest, '#', 1), '?', 1) AS address, split_part(address, '/', 1) AS written_host,
        translate(written_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        address[length(written_host) + 1:] AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict AS rule_verdict
FROM parts LEFT JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1

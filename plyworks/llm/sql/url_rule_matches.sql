WITH located AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), rules (verdict, domain, folder) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
)
SELECT page_id, host, path, arg_max(domain || folder, length(domain || folder)) AS rule,
       arg_max(verdict, length(domain || folder)) AS verdict
FROM located LEFT JOIN rules ON suffix('.' || host, '.' || domain) AND prefix(path, folder)
GROUP BY ALL

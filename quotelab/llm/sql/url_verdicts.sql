WITH parted AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites(decision, site, section) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
), unwanted(pattern) AS (
    VALUES ('*casino*'), ('*poker*'), ('*-bets.*'), ('*pills*'), ('*porn*'), ('adult-*'), ('ads.*'), ('ads-*'),
           ('spam-*')
), judged AS (
    SELECT *,
           (SELECT max_by({'rule': site || section, 'verdict': decision}, length(site || section)) FROM sites
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, section)) AS best,
           (SELECT max_by(pattern, length(pattern)) FROM unwanted WHERE ('.' || host) GLOB ('*.' || pattern)) AS suspect
    FROM parted
)
SELECT page_id, host, path, best.rule, coalesce(best.verdict, if(suspect IS NULL, 'allow', 'block')) AS verdict,
       if(best IS NULL, suspect, NULL) AS host_pattern
FROM judged

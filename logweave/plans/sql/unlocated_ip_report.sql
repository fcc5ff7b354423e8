WITH il AS (SELECT regexp_extract(line, '"requestip":"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)"', 1) AS ip FROM onoff_lines),
iv AS (SELECT ip, CASE WHEN regexp_matches(ip, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$') AND TRY_CAST(split_part(ip, '.', 1) AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(split_part(ip, '.', 2) AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(split_part(ip, '.', 3) AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(split_part(ip, '.', 4) AS BIGINT) BETWEEN 0 AND 255 THEN TRY_CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(ip, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(ip, '.', 4) AS BIGINT) END AS ip_value FROM il),
m AS (SELECT iv.*, r.start_ip FROM iv LEFT JOIN ip_ranges r ON iv.ip_value BETWEEN r.start_ip AND r.end_ip),
rs AS (SELECT ip, CASE WHEN ip = '' THEN 'no_ip' WHEN ip_value IS NULL THEN 'bad_octet'
                       WHEN length(ip) < 9 THEN 'short_text' WHEN start_ip IS NULL THEN 'no_range' END AS reason FROM m)
SELECT reason, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT ip) AS BIGINT) AS distinct_ips
FROM rs WHERE reason IS NOT NULL GROUP BY reason

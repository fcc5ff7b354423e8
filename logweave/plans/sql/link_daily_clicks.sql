WITH h AS (
  SELECT regexp_extract(line, '\[(\d{2})/([A-Za-z]{3})/(\d{4}):', 3) || CASE regexp_extract(line, '\[(\d{2})/([A-Za-z]{3})/(\d{4}):', 2) WHEN 'Jan' THEN '01' WHEN 'Feb' THEN '02' WHEN 'Mar' THEN '03' WHEN 'Apr' THEN '04' WHEN 'May' THEN '05' WHEN 'Jun' THEN '06' WHEN 'Jul' THEN '07' WHEN 'Aug' THEN '08' WHEN 'Sep' THEN '09' WHEN 'Oct' THEN '10' WHEN 'Nov' THEN '11' WHEN 'Dec' THEN '12' END || regexp_extract(line, '\[(\d{2})/([A-Za-z]{3})/(\d{4}):', 1) AS day_id,
         split_part(regexp_extract(line, '"GET /([^ "]*) HTTP/1\.1" 302( |$)', 1), '?', 1) AS code,
         regexp_extract(line, '- (\d+\.\d+\.\d+\.\d+) - -', 1) AS ip
  FROM access_lines WHERE site = 'short' AND regexp_matches(line, '"GET /([^ "]*) HTTP/1\.1" 302( |$)'))
SELECT day_id, code, CAST(count(*) AS BIGINT) AS redirects, CAST(count(DISTINCT ip) FILTER (WHERE ip <> '') AS BIGINT) AS clients
FROM h GROUP BY ALL

WITH loc AS (
  SELECT start_ip, end_ip,
         string_split(regexp_replace(regexp_replace(location, '^[ \t]+|[ \t]+$', '', 'g'), '\|+$', ''), '|') AS f
  FROM ip_ranges
),
names AS (
  SELECT start_ip, end_ip, len(f) = 11 AS ok, substr(f[3], 1, 2) AS pkey,
         CASE WHEN f[3] IN ('澳门','台湾','香港','海南','天津','北京','重庆') THEN f[3]
              WHEN f[5] IN ('济源','仙桃','潜江','天门','神农架','阿拉尔','石河子') THEN f[5]
              WHEN f[4] = '' THEN f[3] ELSE f[4] END AS ckey
  FROM loc
),
cities AS (SELECT name, arg_max(code, entry_no) AS code FROM city_codes GROUP BY name),
geo AS (
  SELECT n.start_ip, n.end_ip,
         CASE WHEN n.ok THEN coalesce(p.code, '000000') ELSE '000000' END AS province_code,
         CASE WHEN n.ok THEN coalesce(c.code, '000000') ELSE '000000' END AS city_code
  FROM names n LEFT JOIN province_codes p ON p.name = n.pkey LEFT JOIN cities c ON c.name = n.ckey
),
ol AS (
  SELECT line_id, translate(line, chr(9), '') AS line FROM onoff_lines
  WHERE contains(line, 'imei') AND contains(line, 'logid') AND contains(line, 'requestip')
),
op AS (
  SELECT line_id, regexp_extract(line, '\\"imei\\":\\"([A-Za-z0-9]+)\\"', 1) AS imei, regexp_extract(line, '"logid":"([0-9]+)",', 1) AS logid, regexp_extract(line, '"requestip":"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)"', 1) AS ip FROM ol
),
oe0 AS (SELECT line_id, imei, substr(logid, 1, 8) AS day_id, substr(logid, 9, 2) AS hour, ip FROM op WHERE length(logid) >= 10),
oe AS (SELECT s.*, g.start_ip, CASE WHEN length(s.ip) >= 9 AND s.ip_value IS NOT NULL AND g.start_ip IS NOT NULL THEN g.province_code ELSE '000000' END AS province_code, CASE WHEN length(s.ip) >= 9 AND s.ip_value IS NOT NULL AND g.start_ip IS NOT NULL THEN g.city_code ELSE '000000' END AS city_code FROM (SELECT *, CASE WHEN regexp_matches(ip, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$') AND TRY_CAST(split_part(ip, '.', 1) AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(split_part(ip, '.', 2) AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(split_part(ip, '.', 3) AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(split_part(ip, '.', 4) AS BIGINT) BETWEEN 0 AND 255 THEN TRY_CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(ip, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(ip, '.', 4) AS BIGINT) END AS ip_value FROM oe0) s LEFT JOIN geo g ON s.ip_value BETWEEN g.start_ip AND g.end_ip)
SELECT day_id, hour, CAST(count(*) AS BIGINT) AS pv, CAST(count(DISTINCT imei) AS BIGINT) AS uv FROM oe GROUP BY ALL

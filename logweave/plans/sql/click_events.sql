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
cl AS (
  SELECT line_id, translate(line, '"\{' || chr(9), '') AS t FROM click_lines
  WHERE contains(line, 'imei') AND contains(line, 'logid') AND contains(line, 'requestip')
),
cp AS (
  SELECT line_id, regexp_extract(t, 'logid:(\d+),', 1) AS logid, regexp_extract(t, 'ID:([A-Za-z0-9]+),', 1) AS id, regexp_extract(t, 'NAME:(.+),NOTE', 1) AS name, regexp_extract(t, 'NOTE:(.+),channelno', 1) AS note, regexp_extract(t, 'channelno:(\d+),', 1) AS channelno, regexp_extract(t, 'imei:([a-zA-Z0-9]+),', 1) AS imei, regexp_extract(t, 'queryNum:(\d?)},', 1) AS querynum, regexp_extract(t, 'requestip:(\d+\.\d+\.\d+\.\d+),', 1) AS requestip FROM cl
),
ce0 AS (SELECT line_id, substr(logid, 1, 8) AS day_id, substr(logid, 9, 2) AS hour_id, id, name, note, channelno, imei, requestip, querynum FROM cp WHERE length(logid) >= 10),
ce1 AS (SELECT s.*, g.start_ip, CASE WHEN length(s.requestip) >= 9 AND s.ip_value IS NOT NULL AND g.start_ip IS NOT NULL THEN g.province_code ELSE '000000' END AS province_code, CASE WHEN length(s.requestip) >= 9 AND s.ip_value IS NOT NULL AND g.start_ip IS NOT NULL THEN g.city_code ELSE '000000' END AS city_code FROM (SELECT *, CASE WHEN regexp_matches(requestip, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$') AND TRY_CAST(split_part(requestip, '.', 1) AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(split_part(requestip, '.', 2) AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(split_part(requestip, '.', 3) AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(split_part(requestip, '.', 4) AS BIGINT) BETWEEN 0 AND 255 THEN TRY_CAST(split_part(requestip, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(requestip, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(requestip, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(requestip, '.', 4) AS BIGINT) END AS ip_value FROM ce0) s LEFT JOIN geo g ON s.ip_value BETWEEN g.start_ip AND g.end_ip),
ce AS (SELECT line_id, day_id, hour_id, id, name, note, channelno, imei, requestip, province_code AS region_code, city_code AS latn_code, querynum FROM ce1)
SELECT * FROM ce

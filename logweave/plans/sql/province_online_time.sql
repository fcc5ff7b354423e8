WITH de AS (
  SELECT line_id, received_at, line, regexp_extract(line, '\\"imei\\":\\"([A-Za-z0-9]+)\\"', 1) AS imei, regexp_extract(line, '"logid":"([0-9]+)",', 1) AS logid FROM onoff_lines
),
dev AS (
  SELECT line_id, received_at, line, imei,
         try_strptime(substr(logid, 1, 14), '%Y%m%d%H%M%S') AS event_time
  FROM de WHERE length(logid) >= 14
),
devents AS (SELECT * FROM dev WHERE event_time IS NOT NULL),
kept AS (
  SELECT * FROM devents
  WHERE contains(line, 'logid') AND contains(line, 'imei') AND NOT contains(line, '\"type\":\"3\"')
),
loc AS (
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
kp0 AS (SELECT line_id, imei, event_time, regexp_extract(line, '"requestip":"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)"', 1) AS ip FROM kept),
kp AS (SELECT s.*, g.start_ip, CASE WHEN length(s.ip) >= 9 AND s.ip_value IS NOT NULL AND g.start_ip IS NOT NULL THEN g.province_code ELSE '000000' END AS province_code, CASE WHEN length(s.ip) >= 9 AND s.ip_value IS NOT NULL AND g.start_ip IS NOT NULL THEN g.city_code ELSE '000000' END AS city_code FROM (SELECT *, CASE WHEN regexp_matches(ip, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$') AND TRY_CAST(split_part(ip, '.', 1) AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(split_part(ip, '.', 2) AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(split_part(ip, '.', 3) AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(split_part(ip, '.', 4) AS BIGINT) BETWEEN 0 AND 255 THEN TRY_CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(ip, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(ip, '.', 4) AS BIGINT) END AS ip_value FROM kp0) s LEFT JOIN geo g ON s.ip_value BETWEEN g.start_ip AND g.end_ip),
sec AS (SELECT imei, CAST(epoch(event_time) AS BIGINT) AS t, arg_max(province_code, line_id) AS lp FROM kp GROUP BY imei, t),
nb AS (SELECT *, lead(t) OVER (PARTITION BY imei ORDER BY t) AS nxt FROM sec),
dw AS (SELECT lp AS province_code, sum(CASE WHEN nxt - t < 600 THEN nxt - t ELSE 0 END) AS online FROM nb GROUP BY lp),
cn AS (SELECT province_code, count(DISTINCT imei) AS devices, count(*) AS events FROM kp GROUP BY province_code)
SELECT cn.province_code, CAST(devices AS BIGINT) AS devices, CAST(events AS BIGINT) AS events,
       CAST(coalesce(online, 0) AS BIGINT) AS online_seconds FROM cn LEFT JOIN dw USING (province_code)

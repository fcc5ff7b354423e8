WITH af AS (
  SELECT line_id, line,
  CASE WHEN contains(line, '"logid":"') THEN regexp_extract(line, '"logid":"([^"]*)', 1)
         WHEN contains(line, '\"logid\":\"') THEN regexp_extract(line, '\\"logid\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'nologid' END AS logid,
  CASE WHEN contains(line, '"requesttime":"') THEN regexp_extract(line, '"requesttime":"([^"]*)', 1)
         WHEN contains(line, '\"requesttime\":\"') THEN regexp_extract(line, '\\"requesttime\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'norequesttime' END AS requesttime,
  CASE WHEN contains(line, '"requesttype":"') THEN regexp_extract(line, '"requesttype":"([^"]*)', 1)
         WHEN contains(line, '\"requesttype\":\"') THEN regexp_extract(line, '\\"requesttype\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'norequesttype' END AS requesttype,
  CASE WHEN contains(line, '"requestip":"') THEN regexp_extract(line, '"requestip":"([^"]*)', 1)
         WHEN contains(line, '\"requestip\":\"') THEN regexp_extract(line, '\\"requestip\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'norequestip' END AS requestip,
  CASE WHEN contains(line, '"responsecode":"') THEN regexp_extract(line, '"responsecode":"([^"]*)', 1)
         WHEN contains(line, '\"responsecode\":\"') THEN regexp_extract(line, '\\"responsecode\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'noresponsecode' END AS responsecode,
  CASE WHEN contains(line, '"imei":"') THEN regexp_extract(line, '"imei":"([^"]*)', 1)
         WHEN contains(line, '\"imei\":\"') THEN regexp_extract(line, '\\"imei\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'noimei' END AS imei,
  CASE WHEN contains(line, '"ashwid":"') THEN regexp_extract(line, '"ashwid":"([^"]*)', 1)
         WHEN contains(line, '\"ashwid\":\"') THEN regexp_extract(line, '\\"ashwid\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'noashwid' END AS ashwid,
  CASE WHEN contains(line, '"client_mark_id":"') THEN regexp_extract(line, '"client_mark_id":"([^"]*)', 1)
         WHEN contains(line, '\"client_mark_id\":\"') THEN regexp_extract(line, '\\"client_mark_id\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'noclient_mark_id' END AS client_mark_id,
  CASE WHEN contains(line, '"channelno":"') THEN regexp_extract(line, '"channelno":"([^"]*)', 1)
         WHEN contains(line, '\"channelno\":\"') THEN regexp_extract(line, '\\"channelno\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'nochannelno' END AS channelno,
  CASE WHEN contains(line, '"id":"') THEN regexp_extract(line, '"id":"([^"]*)', 1)
         WHEN contains(line, '\"id\":\"') THEN regexp_extract(line, '\\"id\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'noid' END AS id,
  CASE WHEN contains(line, '"subjectNum":"') THEN regexp_extract(line, '"subjectNum":"([^"]*)', 1)
         WHEN contains(line, '\"subjectNum\":\"') THEN regexp_extract(line, '\\"subjectNum\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'nosubjectNum' END AS subjectnum,
  CASE WHEN contains(line, '"queryNum":"') THEN regexp_extract(line, '"queryNum":"([^"]*)', 1)
         WHEN contains(line, '\"queryNum\":\"') THEN regexp_extract(line, '\\"queryNum\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'noqueryNum' END AS querynum,
  CASE WHEN contains(line, '"imsi":"') THEN regexp_extract(line, '"imsi":"([^"]*)', 1)
         WHEN contains(line, '\"imsi\":\"') THEN regexp_extract(line, '\\"imsi\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'noimsi' END AS imsi
  FROM api_lines
),
apt0 AS (
  SELECT *, CASE WHEN length(logid) > 9 THEN logid
                 WHEN logid = 'nologid' AND requesttime <> 'norequesttime' THEN translate(requesttime, '-: ', '')
                 WHEN starts_with(line, '20') THEN translate(line, '-: ', '') END AS tt
  FROM af
),
apt AS (
  SELECT *, CASE WHEN length(tt) >= 14 THEN substr(tt, 1, 8) END AS day_id,
            CASE WHEN length(tt) >= 14 THEN substr(tt, 9, 2) END AS hour_id,
            CASE WHEN length(tt) >= 14 THEN substr(tt, 11, 2) END AS min_id,
            CASE WHEN length(tt) >= 14 THEN substr(tt, 13, 2) END AS sec_id
  FROM apt0
),
ph0 AS (
  SELECT *, translate(CASE WHEN requesttype = '64' THEN CASE WHEN id <> 'noid' THEN id END
                           ELSE CASE WHEN subjectnum <> 'nosubjectNum' THEN subjectnum END END, '-', '') AS raw
  FROM apt
),
ph1 AS (SELECT *, regexp_replace(raw, '^(\+86|0086|086)', '') AS n FROM ph0),
ph AS (
  SELECT *, CASE WHEN raw IS NOT NULL AND regexp_matches(n, '^[0-9]+$') AND (
      (length(raw) = 3 AND starts_with(n, '1')) OR
      (length(raw) IN (5, 6) AND (starts_with(n, '1') OR starts_with(n, '9'))) OR
      (length(raw) = 10 AND (starts_with(raw, '400') OR starts_with(raw, '800'))
        AND NOT (starts_with(raw, '4002') OR starts_with(raw, '4003') OR starts_with(raw, '4005'))) OR
      (length(raw) IN (11, 12) AND (starts_with(n, '0') OR starts_with(n, '1'))) OR
      (length(raw) >= 13 AND starts_with(n, '1'))) THEN n END AS number
  FROM ph1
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
ac0 AS (
  SELECT line_id, line, day_id, hour_id, min_id, sec_id, requestip,
         CASE WHEN regexp_matches(channelno, '^[0-9]+$') OR channelno = 'client' THEN channelno ELSE 'nochannelno' END AS channelno,
         CASE WHEN imei <> 'noimei' THEN imei WHEN ashwid <> 'noashwid' THEN ashwid
              WHEN client_mark_id <> 'noclient_mark_id' THEN client_mark_id ELSE 'noimei' END AS imei,
         imsi, querynum, number AS subjectnum,
         CASE WHEN regexp_matches(requesttype, '^[0-9]+$') THEN requesttype ELSE 'norequesttype' END AS requesttype,
         responsecode
  FROM ph
),
ac1 AS (SELECT s.*, g.start_ip, CASE WHEN s.requestip IS NULL OR NOT regexp_matches(s.requestip, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$') THEN 'noregionCode' WHEN s.ip_value IS NOT NULL AND g.start_ip IS NOT NULL THEN g.province_code ELSE '000000' END AS province_code, CASE WHEN s.requestip IS NULL OR NOT regexp_matches(s.requestip, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$') THEN 'nolatnCode' WHEN s.ip_value IS NOT NULL AND g.start_ip IS NOT NULL THEN g.city_code ELSE '000000' END AS city_code FROM (SELECT *, CASE WHEN regexp_matches(requestip, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$') AND TRY_CAST(split_part(requestip, '.', 1) AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(split_part(requestip, '.', 2) AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(split_part(requestip, '.', 3) AS BIGINT) BETWEEN 0 AND 255 AND TRY_CAST(split_part(requestip, '.', 4) AS BIGINT) BETWEEN 0 AND 255 THEN TRY_CAST(split_part(requestip, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(requestip, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(requestip, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(requestip, '.', 4) AS BIGINT) END AS ip_value FROM ac0) s LEFT JOIN geo g ON s.ip_value BETWEEN g.start_ip AND g.end_ip),
ac AS (
  SELECT line_id, line, day_id, hour_id, min_id, sec_id, requestip, channelno, imei, imsi,
         city_code AS latn_code, province_code AS region_code, querynum, subjectnum, requesttype, responsecode,
         CASE WHEN day_id IS NULL THEN 'no_time' WHEN subjectnum IS NULL THEN 'bad_number'
              WHEN contains(concat_ws(chr(1), day_id, hour_id, min_id, sec_id, requestip, channelno, imei, imsi,
                   city_code, province_code, querynum, subjectnum, requesttype, responsecode), 'return') THEN 'return_marker' END AS reason
  FROM ac1
),
clean AS (SELECT * FROM ac WHERE reason IS NULL)
SELECT day_id, channelno, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE responsecode <> '0') AS BIGINT) AS failures,
       CAST(count(*) FILTER (WHERE responsecode <> '0') AS DOUBLE) / count(*) AS failure_rate
FROM clean GROUP BY ALL
